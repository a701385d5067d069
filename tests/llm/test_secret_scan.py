"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from fundwatch.llm import queries
from fundwatch.llm.assignments import parse_assignments
from fundwatch.llm.secret_scan import (
    score_credential_name,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    read_rows,
    write_corpus,
)
from tests.support import collect_multiset, collect_by_key

# Maps each input text to its expected findings, as (literal, credential name) pairs.
LITERALS = {
    'a = "x9!k"\nb = a + "Tq2"\ndb_password = b': [
        ("x9!k", "db_password"),
        ("Tq2", "db_password"),
    ],
    'const clientSecret: string = "open sesame 42";': [
        ("open sesame 42", "clientSecret")
    ],
    '{"user": "ann", "pwd": "s3cr#t"}': [("s3cr#t", "pwd")],
    "PART=zz81qq\nexport API_KEY=${PART}k7": [("zz81qq", "API_KEY"), ("k7", "API_KEY")],
    't = "q8w7e6"\nauth = f"Bearer:{t}"': [("q8w7e6", "auth"), ("Bearer:", "auth")],
    "db:\n  passphrase: tr0ub4dor\n  host: db1": [("tr0ub4dor", "passphrase")],
    "<password>hunter2</password>": [("hunter2", "password")],
    '#define SIGNING_KEY "ab" "c12"': [("ab", "SIGNING_KEY"), ("c12", "SIGNING_KEY")],
    "$x = 'p@ss'; 'token' => $x": [("p@ss", "token")],
    "Note: é😀 run --db-pass=a1!b2 now": [("a1!b2", "db-pass")],
    'a = "old1"\na = "new2"\ntoken = a': [("new2", "token")],
    'p = "k3"\np += "y!9"\npwd = p': [("k3", "pwd"), ("y!9", "pwd")],
    'token = (\n    "ab1"\n    "cd2"\n)\n"other"': [("ab1", "token"), ("cd2", "token")],
    'private_key = """QUJD1\nREVG2"""': [("QUJD1\nREVG2", "private_key")],
    "secret: |\n  QUJD1\n  REVG2\nport: 1": [("QUJD1", "secret"), ("REVG2", "secret")],
    "FROM base\nENV DB_PASSWORD sw0rdfish": [("sw0rdfish", "DB_PASSWORD")],
    "define('DB_PASSWORD', 'sw0rdfish')": [("sw0rdfish", "DB_PASSWORD")],
    'x = os.getenv("API_TOKEN", "f4llback")': [("f4llback", "API_TOKEN")],
    '<add key="SmtpPassword" value="m4il!"/>': [("m4il!", "SmtpPassword")],
    "- name: DB_PWD\n  value: k8s!pw\n- name: HOST\n  value: db1!": [
        ("k8s!pw", "DB_PWD")
    ],
    'link = "Server=db1;Uid=ann;Pwd=c0nn!;"': [("c0nn!", "Pwd")],
    "see postgres://ann:s3same@db.example:5432/x": [("s3same", "url_password")],
    'p = "s3same"\nurl = f"redis://:{p}@cache.example"': [("s3same", "url_password")],
    'passphrase = "horse battery staple"': [("horse battery staple", "passphrase")],
    'password =\n"x9!kTq2z"\npwd = \\\n    "y8!j"': [
        ("x9!kTq2z", "password"),
        ("y8!j", "pwd"),
    ],
    "secret:\n  x9!kTq2z\ncredentials:\n  db1:\n    port: 1": [("x9!kTq2z", "secret")],
    'a = "x9!k"\npwd = (a)': [("x9!k", "pwd")],
    'a = " x9!k "\npassword = a.strip()': [(" x9!k ", "password")],
    'pwd = os.environ.get("X") or "x9!kTq2z"': [("x9!kTq2z", "pwd")],
    'token = env["T"] ?? "x9!k"; c = f(pwd="y8!j") or 1': [
        ("x9!k", "token"),
        ("y8!j", "pwd"),
    ],
    'user, password = "ann1", "x9!kTq2z"': [("x9!kTq2z", "password")],
    'pwd, user = ("x9!k", "ann1")': [("x9!k", "pwd")],
    'connect(\n  host, pwd="x9!k", name="db1!")': [("x9!k", "pwd")],
    'sort_key = "last name first"\n"secret":\n  "user1": 5': [],
    "http://host.example:8080/a@b and ftp://ann:<password>@host.example": [],
    'columns = ("password", "surname"); form.get("password", "")': [],
    'password = os.getenv("DB_PASS1")': [],
    'password = "changeme"; token = "${TOKEN}"; secret = None': [],
    'password_file = "/etc/pw1"; eos_token = "</s>"; colour = "r3d!"': [],
    "The secret: nobody knows. if password == other": [],
}

# Incomplete constructs that could make the lexer repeatedly scan to the end of the input.
INCOMPLETE_FRAGMENTS = ["k:v", "a=", '"', "x='", "<a>", "${", "-", "token="]
INCOMPLETE_FRAGMENTS += ['a="""\n', " a: |\n", "://a:", "a=( ", 'a=\\"']
INCOMPLETE_FRAGMENTS += ["a, ", "a,b=", "a=f(", "a=f() or ", "a=\n "]


def pattern_report(text: str) -> tuple:
    assign_pattern = "(password|passwd|secret|token|api_?key)"
    assign_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m for m in re.finditer(assign_pattern, text, re.I | re.A) if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [(kind, *match.span()) for kind in matches for match in matches[kind]]
    serialized = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    return (
        *map(len, matches.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_pattern_findings_match_reference_regexes(spark, tmp_path, sample_dir):
    rng = random.Random(1)
    fragments = ["ToKeN", "api_key", "ſecret", " = ", ":", '"', "'"]
    fragments += ["AKIA", "Q7" * 6, "a1" * 8, "é😀", " "]
    rows = [(n, "".join(rng.choices(fragments, k=25))) for n in range(500)]
    rows += edge_case_documents() + read_rows(sample_dir, "documents", "doc_id", "text")
    report_rows = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert all(
        sum(row[column] for row in report_rows) > 20
        for column in ("n_assign", "n_access", "n_hex")
    )
    assert Counter(
        (
            *row[:5],
            ",".join(s for s in row.spans.split(",") if not s.startswith("literal")),
        )
        for row in report_rows
    ) == Counter((doc_id, *pattern_report(text or "")) for doc_id, text in rows)


def test_detects_literals_that_flow_into_credential_names(spark):
    texts = list(LITERALS)
    findings = collect_by_key(
        scan_secrets(make_documents(spark, enumerate(texts))), "doc_id", "findings"
    )
    assert {
        text: [
            (text[f.start : f.end], f.target)
            for f in findings[n]
            if f.kind == "literal"
        ]
        for n, text in enumerate(texts)
    } == LITERALS


def test_traces_repeated_self_concatenation_to_source_literal(spark):
    text = 'v = "k9"\n' + "v = v + v\n" * 20_000 + "password = v"
    (row,) = scan_secrets(make_documents(spark, [(1, text)])).collect()
    assert [(f.start, f.end) for f in row.findings] == [(5, 7)]


@pytest.mark.parametrize("unit", INCOMPLETE_FRAGMENTS)
def test_lexes_repeated_fragments_in_linear_time(unit):
    def measure_parse_time(repeats: int) -> float:
        start_time = time.process_time()
        parse_assignments(unit * repeats)
        return time.process_time() - start_time

    assert measure_parse_time(100_000) < 40 * measure_parse_time(10_000) + 0.1


def test_scores_credential_names_by_component_words():
    names = [
        "DB_PASSWORD2",
        "awsAccessKey",
        "sort_key",
        "tokenizer",
        "token_count",
        "compass",
    ]
    assert [score_credential_name(name) for name in names] == [
        1.0,
        1.0,
        0.5,
        0.0,
        0.0,
        0.0,
    ]


def test_redacts_entire_passphrase(spark):
    docs_df = make_documents(spark, [(1, 'password = "mountain river lantern" # set')])
    assert redact_secrets(docs_df).first().text == 'password = "[SECRET]" # set'


def test_redacts_only_values_and_preserves_edge_case_rows(spark):
    text_with_secrets = (
        f'é token = "{"a1" * 20}" and AKIA{"Q7" * 8}, x = "p4ss!"; pwd = x.'
    )
    docs_df = make_documents(
        spark, [(1, text_with_secrets[:-1]), *edge_case_documents()]
    )
    redacted_df = redact_secrets(docs_df)
    expected_text = 'é token = "[SECRET]" and [SECRET], x = "[SECRET]"; pwd = x'
    assert redacted_df.columns == docs_df.columns
    assert collect_multiset(redacted_df, "doc_id", "text") == Counter(
        [(1, expected_text), *edge_case_documents()]
    )
    assert scan_secrets(redacted_df).filter("size(findings) > 0").isEmpty()
