WITH listed AS ${jobs_with_skills}
SELECT * FROM ${report_lines}
