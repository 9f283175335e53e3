"""Flatten landed roll-call documents into ballots.

A document holds one bill with all its roll calls; each roll call holds its
bench guidance and its ballots.  ``explode`` on the declared arrays turns
them into rows, and every text field is stripped of Unicode whitespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.functions.dates import parse_day_first
from plenaria.functions.text import ustrip
from plenaria.operators.dimensions import canonicalize_party
from plenaria.session import bounded_broadcast

# Bench code of the government leader in the guidance block.
GOVERNMENT_BENCH = "GOV."
FREE_VOTE = "Liberado"
# Copies of each listed bill, so that the roll calls of a hot bill spread over as many tasks.
BILL_SALTS = 16


def distinct_bills(listings: DataFrame) -> DataFrame:
    """Distinct bill ids per listing year: the bills to fetch."""
    return listings.select("listing_year", "bill_id").distinct()


def bill_keys(details: DataFrame) -> DataFrame:
    """Bill id to stripped type, number and year."""
    return details.select(
        "bill_id",
        ustrip("_tipo").alias("bill_type"),
        ustrip("_numero").alias("bill_number"),
        ustrip("_ano").alias("bill_year"),
    )


def roll_call_id(date_text: F.Column, time_text: F.Column, session: F.Column) -> F.Column:
    """Raw date, time and session joined by dots, ``/`` to ``-`` and ``:`` to ``.``.

    ``7/2/2007``, ``9:30``, ``123`` gives ``7-2-2007.9.30.123``.  The bill is
    not part of the id.
    """
    return F.translate(F.concat(date_text, F.lit("."), time_text, F.lit("."), session), "/:", "-.")


def government_guidance(benches: F.Column, bench: str = GOVERNMENT_BENCH) -> F.Column:
    """Guidance of the first bench whose stripped code is ``bench``; ``Liberado`` if none.

    A blank guidance stays blank; later matching benches are ignored.
    """
    matching = F.filter(benches, lambda b: ustrip(b.getField("_Sigla")) == F.lit(bench))
    return F.when(
        F.coalesce(F.size(matching), F.lit(0)) > 0,
        ustrip(F.get(matching, 0).getField("_orientacao")),
    ).otherwise(F.lit(FREE_VOTE))


def bench_digest(benches: F.Column) -> F.Column:
    """A digest of a roll call's bench block: a short key for everything that follows from the block."""
    return F.sha2(F.to_json(benches), 256)


def bench_guidance(documents: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every party's own guidance in each different bench block of the documents.

    A party is named by its current name.  The first bench of a party counts;
    blank, missing or free guidance gives no row.
    """
    blocks = documents.select(F.explode("Votacoes.Votacao.orientacaoBancada.bancada").alias("benches"))
    blocks = blocks.select(bench_digest(F.col("benches")).alias("bench_digest"), "benches").dropDuplicates(["bench_digest"])
    benches = blocks.select("bench_digest", F.posexplode("benches").alias("place", "bench"))
    named = benches.select("bench_digest", "place", ustrip("bench._Sigla").alias("party"), ustrip("bench._orientacao").alias("said"))
    first = canonicalize_party(named, aliases).groupBy("bench_digest", "party").agg(F.min(F.struct("place", "said")).alias("first"))
    return first.select("bench_digest", "party", F.col("first.said").alias("party_guidance")).where(
        ~F.col("party_guidance").isin("", FREE_VOTE)
    )


def explode_roll_calls(documents: DataFrame, strict_dates: bool = False) -> DataFrame:
    """One row per roll call of each document, header stripped and derived.

    Keeps the raw ballots array (``_ballots``) and bench block for the next
    steps; a lone roll call parses as a one-item array.
    """
    rc = documents.select(
        ustrip("Sigla").alias("bill_type"),
        ustrip("Numero").alias("bill_number"),
        ustrip("Ano").alias("bill_year"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        F.explode("Votacoes.Votacao").alias("_rc"),
    )
    date_text = ustrip(F.col("_rc._Data"))
    time_text = ustrip(F.col("_rc._Hora"))
    session = ustrip(F.col("_rc._codSessao"))
    ballots = F.col("_rc.votos.Deputado")
    return rc.select(
        "bill_type",
        "bill_number",
        "bill_year",
        "fetched_at",
        ustrip(F.col("_rc._Resumo")).alias("summary"),
        ustrip(F.col("_rc._ObjVotacao")).alias("object"),
        date_text.alias("date_text"),
        time_text.alias("vote_time"),
        session.alias("session"),
        F.when(ballots.isNull(), F.lit(0)).otherwise(F.size(ballots)).alias("ballots"),
        parse_day_first(date_text, strict=strict_dates).alias("vote_date"),
        roll_call_id(date_text, time_text, session).alias("roll_call_id"),
        government_guidance(F.col("_rc.orientacaoBancada.bancada")).alias("guidance"),
        bench_digest(F.col("_rc.orientacaoBancada.bancada")).alias("bench_digest"),
        ballots.alias("_ballots"),
    )


def explode_ballots(roll_calls: DataFrame) -> DataFrame:
    """One row per ballot of each roll call, the stripped header copied on."""
    keep = [c for c in roll_calls.columns if c != "_ballots"]
    b = roll_calls.select(*keep, F.explode("_ballots").alias("_b"))
    return b.select(
        *keep,
        ustrip(F.col("_b._ideCadastro")).alias("member_id"),
        ustrip(F.col("_b._Nome")).alias("member_name"),
        ustrip(F.col("_b._Partido")).alias("party_raw"),
        ustrip(F.col("_b._UF")).alias("state"),
        ustrip(F.col("_b._Voto")).alias("vote"),
    )


def link_bill_documents(
    bills: DataFrame, details: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Listed bills linked to details and then to their documents.

    Returns ``(linked, skipped)``: one linked row per (listing year, bill id,
    document row), and the listed bills that have no details or no document.
    """
    keyed = distinct_bills(bills).join(bill_keys(details), "bill_id")
    docs = documents.select(
        ustrip("Sigla").alias("bill_type"),
        ustrip("Numero").alias("bill_number"),
        ustrip("Ano").alias("bill_year"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
        F.when(F.col("Votacoes.Votacao").isNull(), F.lit(0))
        .otherwise(F.size("Votacoes.Votacao"))
        .alias("roll_calls"),
    )
    key = ["bill_type", "bill_number", "bill_year"]
    linked = keyed.join(docs, key).select(
        "listing_year", "bill_id", *key, "fetched_at", "roll_calls"
    )
    skipped = distinct_bills(bills).join(linked.select("listing_year", "bill_id"), ["listing_year", "bill_id"], "left_anti")
    return linked, skipped


def roll_calls_in_listing_year(
    listings: DataFrame, details: DataFrame, documents: DataFrame, strict_dates: bool = False
) -> DataFrame:
    """Roll calls of listed bills, each kept only under the year it happened in.

    A bill listed in two years keeps each roll call once.  The listing side
    (bills per year) is joined to the exploded roll calls on bill key and
    year; it is broadcast when its row count is within bound.  Above the bound
    the roll calls are shuffled, and a salt from their id keeps those of a hot
    bill from meeting on one key.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(BILL_SALTS - 1)))
    keyed = bounded_broadcast(distinct_bills(listings).join(bill_keys(details), "bill_id").withColumn("_salt", salts))
    rc = explode_roll_calls(documents, strict_dates=strict_dates)
    return rc.join(
        keyed,
        (rc.bill_type == keyed.bill_type)
        & (rc.bill_number == keyed.bill_number)
        & (rc.bill_year == keyed.bill_year)
        & (F.year(rc.vote_date) == keyed.listing_year)
        & (F.pmod(F.xxhash64(rc.roll_call_id), F.lit(BILL_SALTS)) == keyed["_salt"]),
    ).select(
        keyed.listing_year,
        keyed.bill_id,
        keyed.bill_type,
        keyed.bill_number,
        keyed.bill_year,
        *[rc[c] for c in rc.columns if c not in ("bill_type", "bill_number", "bill_year")],
    )
