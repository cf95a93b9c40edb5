SELECT DISTINCT p.quote_id AS polar_quote_id, o.quote_id AS other_quote_id, corridor_id,
       100 * (o.distance_nm::BIGINT - p.distance_nm) / nullif(o.distance_nm, 0) AS saving_pct,
       greatest(p.quoted_at, o.quoted_at) AS paired_at
FROM route_quotes p JOIN route_quotes o USING (corridor_id, origin_port, dest_port)
WHERE p.route = 'polar' AND o.route <> 'polar'
  AND o.quoted_at BETWEEN p.quoted_at - INTERVAL 24 HOUR AND p.quoted_at + INTERVAL 24 HOUR
