-- Manual ballots with their session's metadata.
WITH m AS (
  SELECT regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.csv$', '') AS session_key, member_name, vote, party, state
  FROM manual_ballots
  WHERE regexp_replace(vote, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') IS NULL OR regexp_replace(vote, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') NOT IN ('-', 'Art. 17')
), att AS (
  SELECT m.session_key, m.member_name, m.vote, m.party, m.state, s.term, s.vote_date, s.vote_time, s.roll_call_id,
         s.bill_type, s.bill_number, s.bill_year, s.guidance
  FROM m JOIN manual_sessions s USING (session_key)
), ids AS (
  SELECT term, member_name, min(member_id) AS matched_id FROM (SELECT DISTINCT term, member_name, member_id FROM ballots WHERE member_id IS NOT NULL)
  GROUP BY term, member_name HAVING count(*) = 1
), res AS (
  SELECT att.*, ids.matched_id FROM att LEFT JOIN ids USING (term, member_name)
), ov AS (
  -- Of several listed ids: who voted in the term, then who did so for the state, then the smallest.
  SELECT a.member_name, a.term, a.state,
         min({'absent': s.term IS NULL, 'elsewhere': s.state IS DISTINCT FROM trim(a.state, ' '), 'id': o.member_id}).id AS oid
  FROM (SELECT DISTINCT member_name, term, state FROM att) a
  JOIN id_overrides o USING (member_name)
  LEFT JOIN (SELECT DISTINCT member_id, term, state FROM ballots) s ON s.member_id = o.member_id AND s.term = a.term
  WHERE o.member_id IS NOT NULL
  GROUP BY a.member_name, a.term, a.state
), fin AS (
  SELECT res.*, coalesce(res.matched_id, ov.oid) AS member_id FROM res
  LEFT JOIN ov ON ov.member_name = res.member_name AND ov.term = res.term AND ov.state IS NOT DISTINCT FROM res.state
)
SELECT session_key, member_name, vote, party, state, term, vote_date, vote_time, roll_call_id, bill_type, bill_number, bill_year, guidance FROM att
