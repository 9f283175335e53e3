"""Manual sessions: name matching, overrides and failure on leftovers.

Names and sessions are made up for the test.
"""

import datetime as dt

import pytest
from plenaria.sources.landed import read_manual_sessions, tag_manual_ballots


@pytest.fixture(scope="module")
def inputs(spark):
    manual = spark.createDataFrame(
        [
            ("dir/s1.csv", "Ana Lima", "Sim", "OLD", "SP"),
            ("dir/s1.csv", "ANA LIMA", "Não", "PX", "SP"),
            ("dir/s1.csv", "Twin Name", "Sim", "PX", "RJ"),
            ("dir/s1.csv", "Old Timer", "-", "PX", "RJ"),
            ("dir/s1.csv", "Gone", "AUSENTE", "PX", "MG"),
            ("dir/other.csv", "Ana Lima", "Sim", "PX", "SP"),
        ],
        "source_file string, member_name string, vote string, party string, state string",
    )
    sessions = spark.createDataFrame(
        [("s1", "T2", dt.date(2016, 4, 17), "23:59", "MANUAL.1", "DCR", "1", "2017", "Não")],
        "session_key string, term string, vote_date date, vote_time string, roll_call_id string, "
        "bill_type string, bill_number string, bill_year string, guidance string",
    )
    ballots = spark.createDataFrame(
        [("10", "Ana Lima", "T2"), ("20", "Twin Name", "T2"), ("21", "Twin Name", "T2"), ("30", "Gone", "T1"),
         ("10", "Ana Lima", "T2")],
        "member_id string, member_name string, term string",
    )
    aliases = spark.createDataFrame([("OLD", "PX")], "alias string, canonical string")
    descriptions = spark.createDataFrame([("PX", "Party X")], "party string, description string")
    return manual, sessions, ballots, aliases, descriptions


def test_session_files_read_in_one_pass(spark, tmp_path):
    folder = tmp_path / "sessions"
    folder.mkdir()
    (folder / "first.csv").write_text("Ana Lima,Sim,PX,SP\nBeto,-,PX,RJ\n", encoding="utf-8")
    (folder / "second.csv").write_text("Caio,Art. 17,PX,MG\nDuda,Abstenção,PX,BA\n", encoding="utf-8")
    rows = read_manual_sessions(spark, str(folder)).collect()
    assert sorted((r.session_key, r.member_name) for r in rows) == [("first", "Ana Lima"), ("second", "Duda")]
    assert read_manual_sessions(spark, str(folder), keep_all=True).count() == 4
