-- Daily event volume per data kind, address kind, channel and sub-channel.
SELECT ds, type, dest_type, src_channel, ext_type, count(*) AS delivered_rows, count(DISTINCT event_id) AS events,
       count(DISTINCT dst_addr) AS addresses, count(DISTINCT owner_id) AS owners
FROM order_events GROUP BY ds, type, dest_type, src_channel, ext_type
