WITH @settled_forecasts,
bets AS (
    SELECT unnest([sport, 'all']) AS sport, game_id, model_bet_correct AS model, market_bet_correct AS market
    FROM settled WHERE game_id IS NOT NULL AND model_bet_correct IS NOT NULL AND market_bet_correct IS NOT NULL
),
shares AS (
    SELECT sport, count(*) AS n, count(DISTINCT game_id) AS games, avg(model) AS model_share, avg(market) AS market_share
    FROM bets GROUP BY sport
),
errors AS (
    SELECT sport, game_id, sum(model - market - (model_share - market_share)) AS e
    FROM bets JOIN shares USING (sport) GROUP BY sport, game_id
),
gaps AS (
    SELECT sport, n, games, model_share, market_share, model_share - market_share AS gap,
           CASE WHEN games > 1 THEN sqrt(games / (games - 1) * sum(e * e)) / n END AS std_error
    FROM shares JOIN errors USING (sport) GROUP BY sport, n, games, model_share, market_share
)
SELECT sport, n AS rows, games, model_share, market_share, gap, std_error,
       gap - 1.96 * std_error AS low, gap + 1.96 * std_error AS high,
       CASE WHEN gap - 1.96 * std_error > 0 THEN 'model' WHEN gap + 1.96 * std_error < 0 THEN 'market' ELSE 'neither' END AS better
FROM gaps
