-- Totals and means of the pick flags and rank gaps.
WITH {{contests}}
SELECT CAST(sum(picked_by_is_A) AS BIGINT) AS picked_sum, avg(picked_by_is_A) AS picked_mean,
       CAST(sum(is_decider) AS BIGINT) AS decider_sum, avg(is_decider) AS decider_mean,
       avg(rank_diff) AS rank_diff_mean, avg(abs_rank_diff) AS abs_gap_mean, CAST(max(abs_rank_diff) AS INTEGER) AS abs_gap_max
FROM contests
