"""Test secret scanning. All credentials in this file are synthetic test data."""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from clickdex.llm.secret_features import CODE_WORDS, build_dictionary
from clickdex.llm.secret_scan import (
    SecretModel,
    find_candidates,
    fit_secret_model,
    forest_to_sql,
    label_candidates,
    scan_secrets,
)
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_df

FINDINGS_SCHEMA = (
    "before string, candidate string, after string, path string, is_secret boolean"
)


def random_finding(rng):
    """Return a random labelled finding. Negatives differ from a secret in exactly one of context, path or value."""
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 44))
    )
    placeholder = "".join(
        rng.choices(["your", "Example", "token", "Here", "value"], k=6)
    )
    return rng.choice(
        [
            *[
                ('api_key = "', key, '"', "app/main.py", True),
                ("Bearer ", key, "", "app/main.py", True),
            ]
            * 2,
            ('checksum = "', key, '"', "app/main.py", False),
            ('api_key = "', key, '"', "tests/fixtures.py", False),
            ('api_key = "', placeholder, '"', "app/main.py", False),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [
        *(random_finding(rng) for _ in range(900)),
        (None, None, None, None, False),
        ("a", "b", "c", "d", None),
    ]
    findings = with_clashing_columns(
        make_df(spark, rows, FINDINGS_SCHEMA), "label", "digits"
    )
    return fit_secret_model(findings, max_rows=600, trees=10)


def test_detects_secrets_and_filters_false_positives_in_unseen_documents(spark, model):
    rng = random.Random(6)
    findings = [random_finding(rng) for _ in range(300)]
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)}\n{''.join(finding[:3])}\n{random_text(doc_id, 3)}",
            finding[3],
        )
        for doc_id, finding in enumerate(findings)
    ]
    docs = with_clashing_columns(
        make_df(spark, rows, "doc_id bigint, text string, source string"),
        "score",
        "candidate",
    )
    detected_ids = {row.doc_id for row in scan_secrets(docs, model).collect()}
    assert (
        len(
            detected_ids
            ^ {doc_id for doc_id, finding in enumerate(findings) if finding[4]}
        )
        <= 3
    )
    plan = (
        model.score(find_candidates(docs))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|MapIn|UDF", plan)


def test_generalizes_to_unseen_formats_and_key_names(spark):
    rng = random.Random(7)

    def generate_rows(templates, secret_names, non_secret_names):
        for doc_id in range(600):
            key = "".join(
                rng.choices(
                    string.ascii_letters + string.digits * 2, k=rng.randint(8, 40)
                )
            )
            placeholder = rng.choice(
                [
                    "null",
                    "${TOKEN}",
                    "your_token_here",
                    "config.value",
                    "default",
                    "600",
                ]
            )
            names, value = rng.choice(
                [
                    (secret_names, key),
                    (secret_names, placeholder),
                    (non_secret_names, key),
                ]
            )
            text = f"{random_text(doc_id, 8)}\n{rng.choice(templates).format(rng.choice(names), value)}\n{random_text(doc_id, 2)}"
            start = text.index(value)
            yield doc_id, text, "app.py", start, start + len(value), (names, value) == (
                secret_names,
                key,
            )

    schema = "doc_id bigint, text string, source string, start bigint, end bigint, planted boolean"
    train_data = generate_rows(
        ['{} = "{}"', "{}: {}", "{}={}", "my {} is {}"],
        ["password", "API_KEY", "token"],
        ["md5", "title"],
    )
    test_templates = ["{}:\n  {}", "run --{} {}", "<{0}>{1}</{0}>", "set('{}', '{}')"]
    test_data = list(
        generate_rows(
            test_templates,
            ["client_secret", "dbPwd", "signing-key"],
            ["checksum", "Author", "etag"],
        )
    )
    train_data = make_df(spark, train_data, schema)
    model = fit_secret_model(
        label_candidates(find_candidates(train_data), train_data.filter("planted")),
        trees=11,
    )
    detected_ids = {
        row.doc_id
        for row in scan_secrets(make_df(spark, test_data, schema), model).collect()
    }
    expected_ids = {row[0] for row in test_data if row[-1]}
    assert len(detected_ids & expected_ids) >= 0.9 * max(
        len(detected_ids), len(expected_ids)
    )


def test_forest_sql_matches_mean_of_tree_predictions(spark):
    feature_exprs = [f"hash(id, {i}) / 1e{3 * i} AS x{i}" for i in range(5)]
    df = spark.range(3000).selectExpr(
        *feature_exprs, "double(x1 > 0 AND x4 < 0 OR hash(x0) > 1e9) AS label"
    )
    features_df = VectorAssembler(
        inputCols=df.columns[:-1], outputCol="features"
    ).transform(df)
    forest = RandomForestClassifier(numTrees=5, maxDepth=7, seed=1).fit(
        features_df.limit(500)
    )
    for i, tree in enumerate(forest.trees):
        features_df = tree.transform(features_df).selectExpr(
            *features_df.columns, f"prediction AS vote{i}"
        )
    mean_expr = "(vote0 + vote1 + vote2 + vote3 + vote4) / 5"
    scores = features_df.selectExpr(
        f"{forest_to_sql(forest, df.columns)} AS own", mean_expr
    ).collect()
    assert (
        all(actual == expected for actual, expected in scores) and len(set(scores)) == 6
    )


def test_tied_vote_is_reported_as_secret(spark):
    assert (
        scan_secrets(
            documents(spark, [(1, "pwd=a")], "source"), SecretModel("(1D + 0D) / 2")
        ).count()
        == 1
    )


def test_dictionary_ranks_words_by_document_frequency(spark):
    docs = documents(
        spark,
        [
            (1, "often often often zebra apple"),
            (2, "zebra, apple"),
            (3, None),
            (4, "zebra"),
        ],
    )
    assert build_dictionary(docs, size=2) == (*CODE_WORDS, "zebra", "apple")


def test_candidate_offsets_and_context_for_edge_cases(spark):
    token = "Abcd1234" * 2
    texts = [
        None,
        "",
        token[1:],
        token,
        f"😀 {token}== é\n{token}.{token}x",
        " ".join(f"{token}{i}" for i in range(20_000)),
    ]
    rows = [*enumerate(texts), (3, token), (3, f" {token}"), (None, token)]
    docs = documents(spark, rows, "candidate", "before").selectExpr(
        "*", "cast(null as string) AS source"
    )
    expected = {
        (doc_id, "", match.start(), match[0])
        for doc_id, text in rows
        for match in re.finditer(r"[A-Za-z0-9]{16,}=*", text or "")
    }
    actual = collect_sorted_rows(find_candidates(docs))
    assert len(actual) == len(expected) and {row[:4] for row in actual} == expected
    contexts = [
        ("😀 ", " é\n"),
        (f"😀 {token}== é\n", "."),
        (f"😀 {token}== é\n{token}.", ""),
    ]
    assert [row[4:] for row in actual if row[0] == 4] == contexts


def test_keyword_prefixed_values_and_url_passwords_are_candidates_at_any_length(spark):
    token = "Abcd1234" * 2
    cases = {
        "😀 password = k3Jq9xPz1Lm7\nnext": ["k3Jq9xPz1Lm7"],
        '{"Api-Key": "a!b \\"c", "pwd":\'7\'}': ['a!b \\"c', "7"],
        "DATABASE_PASSWORD=x9$k.2; secret_key => q7#": [
            "DATABASE_PASSWORD=",
            "x9$k.2",
            "q7#",
        ],
        "see db://joe:p@5s:w!@host/x and redis://:z8@host": ["p@5s:w!", "z8"],
        f'token = "{token}"': [token],
        f"token: x!{token}": [f"x!{token}", token],
        'password = "" if token == 3 at http://host:80/a@b; Author: Ann, tokenizer: x, compass: y': [],
        "Authorization: Bearer q7 --password z8 --token\tk9": ["q7", "z8", "k9"],
        "my secret password is hunter2, pwd:\n  below": ["hunter2", "below"],
        '<password>a1</password> setToken("b2") put("apiKey", "c3")': [
            "a1",
            "b2",
            "c3",
        ],
        "-----BEGIN RSA PRIVATE KEY-----\nab+/\ncd==\n-----END": ["ab+/\ncd=="],
        "token" * 50_000: ["token" * 50_000],
    }
    actual = collect_sorted_rows(
        find_candidates(documents(spark, list(enumerate(cases)) * 2, "source"))
    )
    expected = [
        (doc_id, text.index(value), value)
        for doc_id, text in enumerate(cases)
        for value in cases[text]
    ]
    assert [
        (doc_id, start, value) for doc_id, _, start, value, _, _ in actual
    ] == expected
    assert actual[0][4:] == ("😀 password = ", "\nnext")


def test_empty_tables(spark, model):
    assert scan_secrets(documents(spark, [], "source"), model).isEmpty()
    untrained_model = fit_secret_model(make_df(spark, [], FINDINGS_SCHEMA))
    assert (
        scan_secrets(documents(spark, [(1, "a" * 16)], "source"), untrained_model)
        .first()
        .score
        == 1
    )
