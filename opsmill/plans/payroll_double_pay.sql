-- Overtime that monthly payroll pays again for shifts that were uploaded again.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id, row_no, first_name, middle_name, last_name, date, company_id, company_name, check_in, check_out,
        break_time_check_in, break_time_check_out, ot_check_in, ot_check_out, salary_per_month, salary_per_hour, bonus
        ORDER BY source_file) > 1 AS repeat
    FROM timesheets
),
cleaned AS (
    SELECT
        source_file, row_no, id, date, repeat, company_id, company_name,
        first_name || ' ' || middle_name || ' ' || last_name AS full_name,
        CASE WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
             THEN try_strptime(date, '%Y/%m/%d') END AS work_day,
        [CASE WHEN regexp_full_match(trim(replace(x, ',', '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(replace(x, ',', '')) AS DOUBLE) END
         FOR x IN [check_in, check_out, break_time_check_in, break_time_check_out,
                   ot_check_in, ot_check_out, salary_per_month, salary_per_hour, bonus]] AS n
    FROM numbered
),
shifts AS (
    SELECT *,
        CAST(month(work_day) AS INTEGER) AS month,
        CAST(year(work_day) AS INTEGER) AS year,
        n[2] - n[1] - (n[4] - n[3]) AS work_hours,
        n[6] - n[5] AS ot_hours
    FROM cleaned
),
grouped AS (
    SELECT full_name, month, year, company_id, company_name, count(*) FILTER (repeat) AS repeated_rows,
        sum(ot_hours) FILTER (repeat) AS extra_ot_hours, first(n[8] ORDER BY source_file, row_no, id) AS salary_per_hour
    FROM shifts GROUP BY ALL
)
SELECT *, extra_ot_hours * salary_per_hour AS overpaid FROM grouped WHERE repeated_rows > 0
