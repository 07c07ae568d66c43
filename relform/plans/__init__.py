"""Plans: the crash normalization, its jobs and the named queries over them."""
