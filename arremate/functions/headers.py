"""Header detection and the rules naming feed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arremate.functions.text import strip_space

# How many leading lines of a file may hold the header.
HEADER_SEARCH_LINES = 15

# Canonical column names, in the order the naming rules are tried. Each rule
# is a list of alternatives; a label matches when its trimmed, lower-cased
# text satisfies one alternative. ``("n", "imóvel")`` means: contains "n" and
# contains "imóvel". ``uf`` must equal the label exactly.
HEADER_RULES = (
    ("numero_imovel", (("n", "imóvel"), ("n", "imovel"))),
    ("uf", None),
    ("cidade", (("cidade",),)),
    ("bairro", (("bairro",),)),
    ("endereco", (("endere",),)),
    ("preco", (("preço",), ("preco",))),
    ("valor_avaliacao", (("avalia",),)),
    ("desconto", (("desconto",),)),
    ("modalidade", (("modalidade",),)),
    ("link", (("link",),)),
    ("descricao", (("descri",),)),
)

CANONICAL_NAMES = tuple(name for name, _ in HEADER_RULES)


def is_header_line(line: Column) -> Column:
    """A header line holds ``;`` and, lower-cased, ``uf`` and ``imóvel``/``imovel``."""
    low = F.lower(line)
    return (line.contains(";") & low.contains("uf")
            & (low.contains("imóvel") | low.contains("imovel")))


def canonical_name(label: Column) -> Column:
    """The canonical column a header label maps to, or null if none."""
    h = F.lower(strip_space(label))
    out = None
    for name, alternatives in HEADER_RULES:
        if alternatives is None:
            cond = h == name
        else:
            cond = None
            for parts in alternatives:
                c = None
                for part in parts:
                    c = h.contains(part) if c is None else c & h.contains(part)
                cond = c if cond is None else cond | c
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out
