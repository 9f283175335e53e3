-- Listed bills (per listing year) that have no details or no landed document.
WITH keyed AS (
  SELECT DISTINCT l.listing_year, l.codProposicao AS bill_id,
         regexp_replace(d._tipo, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS k_type, regexp_replace(d._numero, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS k_number, regexp_replace(d._ano, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS k_year
  FROM bill_listings l JOIN bill_details d ON d.bill_id = l.codProposicao
), linked AS (
  SELECT DISTINCT k.listing_year, k.bill_id FROM keyed k JOIN roll_call_docs d ON regexp_replace(d.Sigla, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') = k.k_type AND regexp_replace(d.Numero, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') = k.k_number AND regexp_replace(d.Ano, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') = k.k_year
)
SELECT DISTINCT l.listing_year, l.codProposicao AS bill_id FROM bill_listings l
WHERE NOT EXISTS (SELECT 1 FROM linked x WHERE x.listing_year = l.listing_year AND x.bill_id = l.codProposicao)
