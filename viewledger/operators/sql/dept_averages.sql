SELECT dept, avg(salary) AS average_salary FROM employees GROUP BY dept
