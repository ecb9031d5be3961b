WITH RECURSIVE @result_by_game,
bets AS (
    SELECT r.game_date, (f.model_team_home_winner_bet = 1) = (r.home_score > r.away_score) AS won,
           CASE f.model_team_home_winner_bet WHEN 1 THEN market_home_price / 100 ELSE 1 - market_home_price / 100 END AS cost
    FROM forecasts f JOIN result_by_game r USING (game_id)
    WHERE f.model_team_home_winner_bet IN (0, 1) AND market_home_price > 0 AND market_home_price < 100 AND created_at < r.game_date
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY created_at DESC, forecast_id DESC) = 1
),
days AS (
    SELECT game_date, count(*) AS bets, count(*) FILTER (WHERE won) AS won,
           avg(CASE WHEN won THEN 1 / cost - 1 ELSE -1 END) AS earned, row_number() OVER (ORDER BY game_date) AS day
    FROM bets GROUP BY game_date
),
course AS (
    SELECT 0::BIGINT AS day, 1000::DOUBLE AS bankroll
    UNION ALL
    SELECT d.day, c.bankroll + 0.05::DOUBLE * c.bankroll * d.earned FROM course c JOIN days d ON d.day = c.day + 1
)
SELECT game_date, bets, won, 0.05::DOUBLE * before.bankroll AS staked, 0.05::DOUBLE * before.bankroll * earned AS profit, after.bankroll
FROM days JOIN course after ON after.day = days.day JOIN course before ON before.day = days.day - 1
ORDER BY game_date
