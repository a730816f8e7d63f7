"""Secrets in short texts and unseen forms, and stages on tables whose columns have awkward names."""

import random
import string

import pytest

from arremate.llm import mixing, near_documents, secrets, toxicity

CLASHES = ["text_key", "_values", "_gone", "_size", "_key", "_copy", "_s_cut", "_toxicity", "toxicity", "value", "a.b", "component_id"]


def made_up(kind, rng):
    """A credential or a look-alike, made up for the test."""
    letters, digits = string.ascii_letters, string.digits
    key = "".join(rng.choices(letters + digits, k=rng.randint(20, 40)))
    name = rng.choice(["river", "stone", "market", "window"])
    return {
        "url": (f"see postgres://{name}:{key[:12]}@db.local/x for", key[:12]),
        "header": (f"curl -H 'Authorization: Bearer {key}' now", key),
        "environment": (f"export DB_PASSWORD={key[:14]} and run", key[:14]),
        "config": (f"client_secret: '{key}' in the file", key),
        "photo": (f"the photo DSC_{rng.randint(10**9, 10**10)}_{name}_edit.jpeg of us", None),
        "checksum": (f'"integrity": "sha384-{key}{key}" in the lock file', None),
        "prose": (f"the token: {name} is on the table", None),
        "question": (f"your password is {name}, or is it not", None),
        "phone": (f"call {rng.randint(10**15, 10**16)} for the order", None),
    }[kind]


def test_secrets_in_short_texts(spark):
    rng = random.Random(3)
    kinds = ["url", "header", "environment", "config", "photo", "checksum", "prose", "question", "phone"]
    cases = [made_up(k, rng) for k in kinds for _ in range(20)]
    df = spark.createDataFrame([(i, text, "a") for i, (text, _) in enumerate(cases)], "doc_id int, text string, source string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(df).collect()}
    hidden = [i for i, (_, value) in enumerate(cases) if value]
    found = [i for i in masked if secrets.MASK in masked[i]]
    missed = [cases[i][0] for i in hidden if cases[i][1] in masked[i]]
    wrong = [cases[i][0] for i in found if i not in hidden]
    assert len(missed) <= 0.1 * len(hidden), missed
    assert len(wrong) <= 0.1 * len(found), wrong


def test_labelled_findings_need_both_kinds(spark):
    df = spark.createDataFrame([("the token: river", "a")], "text string, source string")
    labelled = spark.createDataFrame([("x", "", "", "a", 1.0)], "value string, before string, after string, path string, label double")
    with pytest.raises(ValueError):
        secrets.scan(df, labelled=labelled)


def test_any_column_name(spark):
    text = "the river is by the market and the stone is in the light of the day"
    rows = [(i, text if i < 2 else f"{i} {t}", "s", *CLASHES) for i, t in enumerate(["", "", "one two", "three", "four five six"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHES))
    model = toxicity.fit([], [], [])
    for change in (secrets.mask_secrets, near_documents.one_of_each, mixing.mixed_documents,
                   lambda d: toxicity.without_toxic(d, model)):
        for docs in (df, df.limit(0)):
            out = change(docs)
            assert out.columns == df.columns
            got = {tuple(r) for r in out.collect()}
            assert got <= set(rows) and bool(got) == (docs is df)
