"""Column lists and schemas of the vote table and its inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The vote table: one row per member per roll call.
VOTE_COLUMNS = [
    "member_id",
    "member_name",
    "state",
    "party",
    "party_description",
    "vote",
    "guidance",
    "vote_date",
    "vote_time",
    "term",
    "roll_call_id",
    "bill_type",
    "bill_number",
    "bill_year",
]

VOTE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c == "vote_date" else T.StringType(), True)
        for c in VOTE_COLUMNS
    ]
)

# Landed roll-call document of one bill, as the XML reader yields it with
# attributes prefixed by an underscore.
BALLOT_STRUCT = T.StructType(
    [
        T.StructField("_Nome", T.StringType()),
        T.StructField("_ideCadastro", T.StringType()),
        T.StructField("_Partido", T.StringType()),
        T.StructField("_UF", T.StringType()),
        T.StructField("_Voto", T.StringType()),
    ]
)
BENCH_STRUCT = T.StructType(
    [T.StructField("_Sigla", T.StringType()), T.StructField("_orientacao", T.StringType())]
)
ROLL_CALL_STRUCT = T.StructType(
    [
        T.StructField("_Resumo", T.StringType()),
        T.StructField("_Data", T.StringType()),
        T.StructField("_Hora", T.StringType()),
        T.StructField("_ObjVotacao", T.StringType()),
        T.StructField("_codSessao", T.StringType()),
        T.StructField(
            "orientacaoBancada",
            T.StructType([T.StructField("bancada", T.ArrayType(BENCH_STRUCT))]),
        ),
        T.StructField(
            "votos", T.StructType([T.StructField("Deputado", T.ArrayType(BALLOT_STRUCT))])
        ),
    ]
)
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("Sigla", T.StringType()),
        T.StructField("Numero", T.StringType()),
        T.StructField("Ano", T.StringType()),
        T.StructField(
            "Votacoes",
            T.StructType([T.StructField("Votacao", T.ArrayType(ROLL_CALL_STRUCT))]),
        ),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("listing_year", T.IntegerType()),
        T.StructField("codProposicao", T.StringType()),
        T.StructField("dataVotacao", T.StringType()),
    ]
)

DETAILS_SCHEMA = T.StructType(
    [
        T.StructField("bill_id", T.StringType()),
        T.StructField("_tipo", T.StringType()),
        T.StructField("_numero", T.StringType()),
        T.StructField("_ano", T.StringType()),
    ]
)

# Columns of a hand-compiled session file (headerless CSV).
MANUAL_CSV_SCHEMA = T.StructType(
    [
        T.StructField("member_name", T.StringType()),
        T.StructField("vote", T.StringType()),
        T.StructField("party", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

# Measures shared by scorecards and series.
MEASURES = ["pro_pct", "anti_pct", "pro_votes", "anti_votes", "total_votes", "roll_calls"]
