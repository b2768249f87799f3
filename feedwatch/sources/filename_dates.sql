-- First DD-MM-YYYY in each listed file name, null when not a real date.
SELECT DISTINCT path, file_name,
       CAST(try_strptime(nullif(regexp_extract(file_name, '(\d{2})-(\d{2})-(\d{4})', 0), ''), '%d-%m-%Y') AS DATE) AS name_date
FROM landed_files
