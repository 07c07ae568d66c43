SELECT * FROM crash_people
