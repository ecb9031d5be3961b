-- Alias spelling to canonical name; the least canonical when an alias is listed twice.
alias_map AS (
    SELECT alias, min(canonical) AS canonical FROM team_aliases GROUP BY alias
)
