-- needs: fact_sales_clean
SELECT * FROM fact_sales_clean
