"""opsmill: PySpark jobs for operations data.

Timesheet workbooks to payroll, log lines to indexed documents, metric samples to
rule and dashboard reports with alert timelines, probe failure policies and topic
tables, as DataFrame and Structured Streaming code.
"""
