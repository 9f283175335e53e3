-- Clean vote table of the landed documents for 2019 through 2023.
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
), keyed AS (
  SELECT DISTINCT l.listing_year, l.codProposicao AS bill_id,
         regexp_replace(d._tipo, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS k_type, regexp_replace(d._numero, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS k_number, regexp_replace(d._ano, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS k_year
  FROM (SELECT * FROM bill_listings WHERE listing_year BETWEEN 2019 AND 2023) l JOIN bill_details d ON d.bill_id = l.codProposicao
), b AS (
  SELECT hh.*, keyed.listing_year, keyed.bill_id, keyed.k_type, keyed.k_number, keyed.k_year, unnest(v.votos.Deputado) AS p
  FROM hh JOIN keyed ON hh.bill_type = keyed.k_type AND hh.bill_number = keyed.k_number AND hh.bill_year = keyed.k_year
                    AND year(hh.vote_date) = keyed.listing_year
), rows AS (
  SELECT regexp_replace(p._ideCadastro, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS member_id, regexp_replace(p._Nome, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS member_name, regexp_replace(p._UF, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS state,
         coalesce(a.canonical, regexp_replace(p._Partido, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g')) AS party, regexp_replace(p._Voto, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS vote, guidance, vote_date, vote_time,
         roll_call_id, k_type AS bill_type, k_number AS bill_number, k_year AS bill_year
  FROM b LEFT JOIN party_aliases a ON a.alias = regexp_replace(p._Partido, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g')
), doc_votes AS (
  SELECT DISTINCT r.member_id, r.member_name, r.state, r.party, coalesce(pd.description, ' ') AS party_description,
         r.vote, r.guidance, r.vote_date, r.vote_time, t.term, r.roll_call_id, r.bill_type, r.bill_number, r.bill_year
  FROM rows r
  LEFT JOIN party_descriptions pd ON pd.party = r.party
  LEFT JOIN gov_terms t ON r.vote_date BETWEEN t.start_date AND t.end_date
  WHERE r.member_id IS NOT NULL AND r.member_id <> '' AND (r.vote IS NULL OR r.vote NOT IN ('-', 'Art. 17'))
)
SELECT member_id, member_name, state, party, party_description, vote, guidance, vote_date, vote_time, term, roll_call_id, bill_type, bill_number, bill_year FROM doc_votes
