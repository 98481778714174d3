SELECT market_pair, year_month, count(DISTINCT user_id) AS customers, count(*) AS legs FROM legs GROUP BY ALL
