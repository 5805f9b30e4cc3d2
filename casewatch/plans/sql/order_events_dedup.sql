-- Each delivered event once.
SELECT DISTINCT * FROM order_events
