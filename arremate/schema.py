"""Names and types shared by every job.

The asset key, the tracked fields and the column order of snapshots, the change
log and the registry are fixed here so that each job agrees on them.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "numero_imovel"

# Fields whose change makes the history job log a new row for an asset.
TRACKED = ("preco", "valor_avaliacao", "desconto", "modalidade")

# Descriptive text columns of a snapshot that are trimmed at ingest.
TEXT_COLUMNS = ("cidade", "bairro", "endereco", "modalidade", "link", "descricao")

# Registry attributes overwritten from each run's snapshot.
REGISTRY_ATTRS = ("uf", "cidade", "bairro", "endereco", "descricao", "link")

SNAPSHOT_COLUMNS = (
    "numero_imovel", "uf", "cidade", "bairro", "endereco",
    "preco", "valor_avaliacao", "desconto", "modalidade",
    "descricao", "link", "observed_at", "observed_date",
)

MONEY_COLUMNS = ("preco", "valor_avaliacao")
DOUBLE_COLUMNS = ("preco", "valor_avaliacao", "desconto")

LOG_COLUMNS = (
    "numero_imovel", "observed_at", "observed_date",
    "preco", "valor_avaliacao", "desconto", "modalidade",
)

REGISTRY_COLUMNS = (
    "numero_imovel", "uf", "cidade", "bairro", "endereco",
    "descricao", "link", "first_seen", "last_seen",
)


def _field(name: str) -> T.StructField:
    if name in DOUBLE_COLUMNS:
        return T.StructField(name, T.DoubleType())
    if name == "observed_at":
        return T.StructField(name, T.TimestampNTZType())
    if name in ("observed_date", "first_seen", "last_seen"):
        return T.StructField(name, T.DateType())
    return T.StructField(name, T.StringType())


SNAPSHOT_SCHEMA = T.StructType([_field(c) for c in SNAPSHOT_COLUMNS])
LOG_SCHEMA = T.StructType([_field(c) for c in LOG_COLUMNS])
REGISTRY_SCHEMA = T.StructType([_field(c) for c in REGISTRY_COLUMNS])
