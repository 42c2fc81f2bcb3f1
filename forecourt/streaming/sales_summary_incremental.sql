-- The incrementally kept summary ends equal to the batch summary, without the run clock.
SELECT periode, class, model, total FROM ({{sales_summary}})
