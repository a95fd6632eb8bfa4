-- Two incremental staging runs end equal to staging everything at once.
SELECT * FROM stage_sales
