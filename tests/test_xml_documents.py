"""Landed XML documents flatten to the same ballots as the Parquet copy."""

import os

from plenaria.operators.ingest import explode_ballots, explode_roll_calls
from plenaria.sources.landed import XML_ROW_TAG, read_bill_details, read_bill_listings, read_roll_call_documents
from tests.conftest import data_root


def test_xml_round_trip(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001", "roll_call_docs.parquet")
    docs = read_roll_call_documents(spark, source)
    landed = str(tmp_path / "xml")
    docs.write.option("rowTag", XML_ROW_TAG).option("rootTag", "proposicoes").xml(landed)
    back = read_roll_call_documents(spark, landed, fmt="xml")
    cols = ["member_id", "member_name", "party_raw", "state", "vote", "roll_call_id", "guidance", "bill_type"]
    a = explode_ballots(explode_roll_calls(docs)).select(*cols)
    b = explode_ballots(explode_roll_calls(back)).select(*cols)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_file_names_carry_what_responses_leave_out(spark, tmp_path):
    details, listings = tmp_path / "details", tmp_path / "listings"
    details.mkdir()
    listings.mkdir()
    (details / "a%2Fb+c%25.xml").write_text('<r><proposicao tipo=" PL " numero="7" ano="2020"/></r>')
    (details / "12.xml").write_text('<r><proposicao tipo="PEC" numero="8" ano="2021"></proposicao></r>')
    for year in (2019, 2020, 2021):
        (listings / f"{year}.xml").write_text(
            f"<r><proposicao><codProposicao>{year}1</codProposicao><dataVotacao>01/02/{year}</dataVotacao></proposicao></r>"
        )
    found = sorted(tuple(row) for row in read_bill_details(spark, str(details), "xml").collect())
    assert found == [("12", "PEC", "8", "2021"), ("a/b+c%", "PL", "7", "2020")]
    listed = read_bill_listings(spark, str(listings), 2020, 2022, "xml")
    assert sorted(tuple(row) for row in listed.collect()) == [(2020, "20201", "01/02/2020"), (2021, "20211", "01/02/2021")]
    assert len(listed.inputFiles()) == 2
