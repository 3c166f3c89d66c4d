-- Ten highest career point totals by driver name in the warehouse star.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY career_points DESC NULLS LAST, full_name NULLS LAST) AS INTEGER) AS rank,
       full_name, career_points
FROM (SELECT d.full_name, CAST(SUM(f.points) AS DECIMAL(15, 2)) AS career_points
      FROM star_fact_results f JOIN star_dim_drivers d ON f.driver_key = d.driver_key
      GROUP BY d.full_name) t
QUALIFY rank <= 10
