-- One cleaned record per timesheet row: the nine clock and money columns as plain decimals, else null.
SELECT id, first_name, middle_name, last_name, date, company_id, company_name,
    n[1] AS check_in, n[2] AS check_out, n[3] AS break_time_check_in, n[4] AS break_time_check_out,
    n[5] AS ot_check_in, n[6] AS ot_check_out, n[7] AS salary_per_month, n[8] AS salary_per_hour,
    n[9] AS bonus
FROM (
    SELECT *,
        [CASE WHEN regexp_full_match(trim(replace(x, ',', '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(replace(x, ',', '')) AS DOUBLE) END
         FOR x IN [check_in, check_out, break_time_check_in, break_time_check_out,
                   ot_check_in, ot_check_out, salary_per_month, salary_per_hour, bonus]] AS n
    FROM timesheets
)
