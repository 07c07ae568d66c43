"""Road-crash casualty jobs and reports built on the relform operators."""
