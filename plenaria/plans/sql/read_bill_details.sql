-- Bill id to stripped type, number and year.
SELECT bill_id, regexp_replace(_tipo, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS bill_type, regexp_replace(_numero, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS bill_number, regexp_replace(_ano, '^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$', '', 'g') AS bill_year FROM bill_details
