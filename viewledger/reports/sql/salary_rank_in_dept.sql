SELECT *, (dense_rank() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST))::INT AS salary_rank FROM employees
