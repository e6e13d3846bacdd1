raw AS (
  SELECT *, row_number() OVER () AS _pos FROM map_picks
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id, team1, team2, map, pick_ban_action, team_action, winner, map_winner, date, map_was_played
      ORDER BY _pos) AS _copy
    FROM raw WHERE map_was_played = true AND date IS NOT NULL
  ) WHERE _copy = 1
), named AS (
  SELECT k.*, row_number() OVER (PARTITION BY match_id ORDER BY _pos) AS map_number,
         coalesce(regexp_replace(k.team1, '^\s+|\s+$', '', 'g'), '') AS s1,
         coalesce(regexp_replace(k.team2, '^\s+|\s+$', '', 'g'), '') AS s2
  FROM kept k
), labelled AS (
  SELECT n.match_id, n.date,
         upper(substr(regexp_replace(regexp_replace(n.map, '^\s+|\s+$', '', 'g'), '^[dD][eE]_', ''), 1, 1))
           || lower(substr(regexp_replace(regexp_replace(n.map, '^\s+|\s+$', '', 'g'), '^[dD][eE]_', ''), 2)) AS map,
         CAST(n.map_number AS INTEGER) AS map_number,
         CASE WHEN n.s1 = '' THEN '' ELSE coalesce(a1.canonical, n.s1) END AS team_A,
         CASE WHEN n.s2 = '' THEN '' ELSE coalesce(a2.canonical, n.s2) END AS team_B,
         CAST(coalesce(n.pick_ban_action = 'pick' AND n.team_action = 'team1', false) AS INTEGER) AS picked_by_is_A,
         CAST(coalesce(n.pick_ban_action = 'decider', false) AS INTEGER) AS is_decider,
         CAST(CASE n.map_winner WHEN 'team1' THEN 1 WHEN 'team2' THEN 0 END AS INTEGER) AS winner_is_A
  FROM named n
  LEFT JOIN team_aliases a1 ON lower(n.s1) = a1.alias
  LEFT JOIN team_aliases a2 ON lower(n.s2) = a2.alias
), ranks AS (
  SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS rname, min(rank) AS rank FROM rankings GROUP BY 1
), ranked AS (
  SELECT l.*,
         CASE WHEN l.winner_is_A = 1 THEN l.team_A WHEN l.winner_is_A = 0 THEN l.team_B END AS winner,
         CAST(coalesce(ra.rank, 51) AS INTEGER) AS team_A_rank, CAST(coalesce(rb.rank, 51) AS INTEGER) AS team_B_rank
  FROM labelled l LEFT JOIN ranks ra ON lower(l.team_A) = ra.rname LEFT JOIN ranks rb ON lower(l.team_B) = rb.rname
), app AS (
  SELECT match_id, map_number, date, map, 'A' AS side, team_A AS team, winner_is_A AS won FROM ranked
  UNION ALL
  SELECT match_id, map_number, date, map, 'B' AS side, team_B AS team, 1 - winner_is_A AS won FROM ranked
), hist AS (
  SELECT a.match_id, a.map_number, a.side, h.won, h.map = a.map AS same_map,
         row_number() OVER (PARTITION BY a.match_id, a.map_number, a.side
                            ORDER BY h.date DESC, h.match_id DESC, h.map_number DESC) AS back
  FROM app a JOIN app h
    ON h.team = a.team AND h.won IS NOT NULL
   AND (h.date, h.match_id, h.map_number) < (a.date, a.match_id, a.map_number)
), feats AS (
  SELECT match_id, map_number, side,
         avg(won) FILTER (WHERE back <= 10) AS form,
         avg(won) FILTER (WHERE same_map) AS map_rate
  FROM hist GROUP BY 1, 2, 3
), contests AS (
  SELECT r.match_id, r.date, r.map, r.map_number, r.team_A, r.team_B, r.winner,
         r.team_A_rank, r.team_B_rank, CAST(r.team_A_rank - r.team_B_rank AS INTEGER) AS rank_diff,
         CAST(abs(r.team_A_rank - r.team_B_rank) AS INTEGER) AS abs_rank_diff,
         r.picked_by_is_A, r.is_decider,
         fa.map_rate AS map_winrate_A, fb.map_rate AS map_winrate_B,
         fa.form AS recent_form_A, fb.form AS recent_form_B, r.winner_is_A,
         CASE WHEN row_number() OVER (ORDER BY r.date, r.match_id, r.map_number) - 1 < floor(0.7 * count(*) OVER ()) THEN 'train'
              WHEN row_number() OVER (ORDER BY r.date, r.match_id, r.map_number) - 1 < floor(0.85 * count(*) OVER ()) THEN 'val'
              ELSE 'test' END AS split_row,
         m.split_match
  FROM ranked r
  LEFT JOIN feats fa ON fa.match_id = r.match_id AND fa.map_number = r.map_number AND fa.side = 'A'
  LEFT JOIN feats fb ON fb.match_id = r.match_id AND fb.map_number = r.map_number AND fb.side = 'B'
  LEFT JOIN (
    SELECT match_id,
           CASE WHEN row_number() OVER (ORDER BY first, match_id) - 1 < floor(0.7 * count(*) OVER ()) THEN 'train'
                WHEN row_number() OVER (ORDER BY first, match_id) - 1 < floor(0.85 * count(*) OVER ()) THEN 'val'
                ELSE 'test' END AS split_match
    FROM (SELECT match_id, min(date) AS first FROM ranked GROUP BY match_id)
  ) m ON m.match_id = r.match_id
)
