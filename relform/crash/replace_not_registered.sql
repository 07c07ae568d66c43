SELECT remoteness AS raw_remoteness, replace(remoteness, 'não registrado', 'Not Registered') AS remoteness FROM (SELECT DISTINCT remoteness FROM crash_people)
