-- Payroll computed per workbook run; for each key, the row of the last run (in binary
-- source_file order) that produced it.
WITH cleaned AS (
    SELECT
        source_file, row_no, id, date, company_id, company_name,
        first_name || ' ' || middle_name || ' ' || last_name AS full_name,
        CASE WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
             THEN try_strptime(date, '%Y/%m/%d') END AS work_day,
        [CASE WHEN regexp_full_match(trim(replace(x, ',', '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(replace(x, ',', '')) AS DOUBLE) END
         FOR x IN [check_in, check_out, break_time_check_in, break_time_check_out,
                   ot_check_in, ot_check_out, salary_per_month, salary_per_hour, bonus]] AS n
    FROM timesheets
),
shifts AS (
    SELECT *,
        CAST(month(work_day) AS INTEGER) AS month,
        CAST(year(work_day) AS INTEGER) AS year,
        n[2] - n[1] - (n[4] - n[3]) AS work_hours,
        n[6] - n[5] AS ot_hours
    FROM cleaned
),
per_run AS (
    SELECT source_file AS run, full_name, month, year, company_id, company_name,
        CAST(count(DISTINCT date) AS BIGINT) AS total_work_days,
        sum(work_hours) AS total_work_hours,
        sum(ot_hours) AS total_ot_hours,
        first(n[7] ORDER BY row_no, id) AS monthly_salary,
        first(n[8] ORDER BY row_no, id) AS salary_per_hour,
        first(n[9] ORDER BY row_no, id) AS bonus
    FROM shifts
    GROUP BY source_file, full_name, month, year, company_id, company_name
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY full_name, month, year, company_id, company_name
        ORDER BY CAST(run AS BLOB) DESC) AS rk
    FROM per_run
)
SELECT full_name, month, year, company_id, company_name, total_work_days, total_work_hours,
    total_ot_hours, monthly_salary, salary_per_hour, bonus,
    monthly_salary / 21.0 * total_work_days + total_ot_hours * salary_per_hour + bonus AS salary
FROM ranked WHERE rk = 1
