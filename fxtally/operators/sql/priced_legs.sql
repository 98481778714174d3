SELECT p.foreign_id, p.user_id, p.timestamp_at, p.year_month, p.day, p.hour, p.market_pair, s.status, p.usd_volume
FROM priced p JOIN active_status s ON s.user_id = p.user_id AND s.year_month = p.year_month
