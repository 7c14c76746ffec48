SELECT *, avg(salary) OVER department AS average_salary FROM employees WHERE dept IS NOT NULL
WINDOW department AS (PARTITION BY dept)
QUALIFY salary * count(salary) OVER department > sum(salary) OVER department
