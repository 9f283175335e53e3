-- Listed bills linked to details and their landed documents.
WITH keyed AS (
  SELECT DISTINCT l.listing_year, l.codProposicao AS bill_id,
         regexp_replace(d._tipo, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS k_type, regexp_replace(d._numero, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS k_number, regexp_replace(d._ano, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS k_year
  FROM bill_listings l JOIN bill_details d ON d.bill_id = l.codProposicao
)
SELECT k.listing_year, k.bill_id, k.k_type AS bill_type, k.k_number AS bill_number, k.k_year AS bill_year, d.fetched_at, CAST(coalesce(len(d.Votacoes.Votacao), 0) AS INT) AS roll_calls FROM keyed k JOIN roll_call_docs d ON regexp_replace(d.Sigla, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') = k.k_type AND regexp_replace(d.Numero, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') = k.k_number AND regexp_replace(d.Ano, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') = k.k_year
