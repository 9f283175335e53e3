-- Term of every parsed roll-call date.
WITH rc AS (
  SELECT regexp_replace(Sigla, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS bill_type, regexp_replace(Numero, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS bill_number, regexp_replace(Ano, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS bill_year, fetched_at,
         unnest(Votacoes.Votacao) AS v
  FROM roll_call_docs
), h AS (
  SELECT *, regexp_replace(v._Data, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS date_text, regexp_replace(v._Hora, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS vote_time, regexp_replace(v._codSessao, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS session
  FROM rc
), hh AS (
  SELECT *, replace(replace(date_text || '.' || vote_time || '.' || session, '/', '-'), ':', '.') AS roll_call_id,
         CASE WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS vote_date,
         CASE WHEN len(list_filter(v.orientacaoBancada.bancada, lambda b: regexp_replace(b._Sigla, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') = 'GOV.')) > 0
              THEN regexp_replace(list_filter(v.orientacaoBancada.bancada, lambda b: regexp_replace(b._Sigla, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') = 'GOV.')[1]._orientacao, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g')
              ELSE 'Liberado' END AS guidance
  FROM h
), x AS (SELECT DISTINCT vote_date FROM hh WHERE vote_date IS NOT NULL)
SELECT x.vote_date, t.term FROM x LEFT JOIN gov_terms t ON x.vote_date BETWEEN t.start_date AND t.end_date
