"""All credentials in these tests are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.samples import make_corpus_df, keeps_clutter, read_parquet_rows, table
from tests.samples import collect_sorted_rows
from wayline.llm import jobs
from wayline.llm.secret_scan import (
    _trace_sensitive_literals,
    _parse_statements,
    redact_secrets,
    scan_secrets,
)

LITERALS = {
    'head = "tr0ub4dor"; login = head + "&3xq"; db.password = login': [
        "tr0ub4dor",
        "&3xq",
    ],
    'const a = `Zx9!kkQ2`;\nlet b = a\nconfig["apiKey"] = b': ["Zx9!kkQ2"],
    'DB_PWD: str = "hunter2"': ["hunter2"],
    "clientSecret := 'p@ss-w0rd'": ["p@ss-w0rd"],
    "$pw = 'Gh7#plo'; $options = ['passphrase' => $pw];": ["Gh7#plo"],
    '{"user": "ann-42", "authorization": "q1w2#e3r4"}': ["q1w2#e3r4"],
    "<credentials>Sp4rk!e</credentials>": ["Sp4rk!e"],
    "run --db-pass=n0t$0bad --verbose": ["n0t$0bad"],
    "password: ${vault.main}\nvault.main: k9#Lm2pq": ["k9#Lm2pq"],
    'dsn_text = "Server=db;Pwd=Tr1cky!;"': ["Server=db;Pwd=Tr1cky!;", "Tr1cky!"],
    'part = "Ab3$xy"\nsigning_key = f"{part}"': ["Ab3$xy"],
    'x = "0ld-v4lue"\nx = "n3w-v4lue"\nsecret = x\nx = "l4ter-one"': ["n3w-v4lue"],
    '#define API_KEY "Zx9!kkQ2"\n#define GREETING "h3llo!you"': ["Zx9!kkQ2"],
    "ENV DB_PASSWORD Gh7#plo\nENV LANG C.UTF-8": ["Gh7#plo"],
    'password = (\n    "Sp4rk!e"\n    "&3xq"\n)': ["Sp4rk!e", "&3xq"],
    "db:\n  password: |-\n    k9#Lm2pq\n  user: ann-42": ["k9#Lm2pq"],
    "see postgres://ann:Tr1cky!@db.test:5432/shop and http://db.test:80/@x": [
        "Tr1cky!"
    ],
    '<add key="password" value="q1w2#e3r4"/><add key="colour" value="#ff00a1"/>': [
        "q1w2#e3r4"
    ],
    "a = b\nb = a\npwd = a": [],
    'greeting = "tr0ub4dor"': [],
    'password_file = "/etc/k3ys"; public_key = "Zx9!kkQ2"': [],
    'if password == "hunter2": pwd = read("hunter2")': [],
    'pwd = "<your pwd>"; secret = "********"; passphrase = "ab1"; key = "username"': [],
    "It's no secret: nobody's password: required.": [],
}


def base_spans(text):
    keyword_pattern = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c
        for c in "(password|passwd|secret|token|api_?key)"
    )
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row.secrets
        for row in scan_secrets(
            make_corpus_df(spark, list(enumerate(LITERALS)))
        ).collect()
    }


@pytest.mark.parametrize(("text", "expected"), LITERALS.items())
def test_detects_literals_that_flow_into_sensitive_names(scanned, text, expected):
    assert [
        text[secret.start : secret.end]
        for secret in scanned[text]
        if secret.kind == "literal"
    ] == expected


def test_pattern_spans_match_reference_regex_search(spark, town, tmp_path):
    rng = random.Random(1)
    fragments = [
        "ToKen",
        "toKen",
        "api_key",
        " ",
        "=",
        ":",
        '"',
        "\t",
        "😀",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "+/.-",
    ]
    texts = [None, "", *("".join(rng.choices(fragments, k=60)) for _ in range(400))]
    texts += [text for (text,) in read_parquet_rows(town, "documents", "text")]
    table(spark, "doc_id long, text string", list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for text, (_, *counts, digest, spans) in zip(
        texts, collect_sorted_rows(jobs.secret_spans(spark, str(tmp_path))), strict=True
    ):
        expected_spans = base_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("literal")
        ] == expected_spans


def test_assignment_span_covers_full_match(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "PASSWD",
        "\u017fecret",
        "ApiKey'",
        " : ",
        "=",
        "\0",
        "\ufeff",
        "\r\n",
        "e\u0301",
        "\U0010ffff",
        "\uffff",
    ]
    fragments += ["AKIA0123456", "ABCDEFG", "0123abcd", "token="]
    texts = ['😀 token = "0123456789abcdef"', "AKIA0123456789TOKEN=abcdefghijkl"]
    texts += [
        "".join(rng.choices(fragments, k=length)) for length in [40] * 200 + [60_000]
    ]
    table(spark, "doc_id long, text string", list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted_rows(
        jobs.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert [spans for _, spans, _ in actual[:2]] == [
        "assign:2:27,hex:11:27",
        "access:0:19,assign:14:32",
    ]
    expected_digests = [
        hashlib.sha256(",".join(base_spans(text)).encode()).hexdigest()
        for text in texts
    ]
    assert [digest for *_, digest in actual] == expected_digests


def test_scans_and_redacts_edge_case_rows(spark):
    assignment_chain = "".join(f"v{i + 1} = v{i} + v{i}\n" for i in range(20_000))
    secret_text = 'é token = "0123456789abcdef0123" end'
    rows = [
        (1, None),
        (2, ""),
        (None, secret_text),
        (None, secret_text),
        (3, f'v0 = "hunter2"\n{assignment_chain}pwd = v20000'),
    ]
    actual = (
        scan_secrets(make_corpus_df(spark, rows))
        .withColumn("clean", redact_secrets("text", "secrets"))
        .collect()
    )
    assert [[secret.kind for secret in row.secrets] for row in actual] == [
        [],
        [],
        *[["assign", "hex"]] * 2,
        ["literal"],
    ]
    assert [row.clean for row in actual[:3]] == [None, "", 'é token = "<SECRET>" end']
    assert actual[4].secrets[0].target == "pwd" and keeps_clutter(actual)


def test_empty_corpus_returns_no_rows(spark):
    assert collect_sorted_rows(scan_secrets(make_corpus_df(spark, []))) == []


@pytest.mark.parametrize(
    "link", ['x="y" + ', '"a=1+" + ', "a: |\n ", """a="b='c'" + """]
)
def test_parser_output_size_is_linear_for_chained_assignments(link):
    text = link * (2**20 // len(link))
    assert sum(
        len(term[0]) for _, terms in _parse_statements(text) for term in terms
    ) < 2 * len(text)


def test_taint_propagation_matches_simulated_execution():
    rng = random.Random(2)
    names = ["a", "b", "c", "d", "pwd"]
    for _ in range(200):
        literals_by_name, lines, expected = (
            {name: set() for name in names},
            [f'{name} = ""' for name in names],
            set(),
        )
        for line in range(12):
            target, terms = rng.choice(names), rng.sample(
                [*names, f'"x{line}"', f'"y{line}"'], 2
            )
            literals_by_name[target] = set().union(
                *(literals_by_name.get(term, {term[1:-1]}) for term in terms)
            )
            lines.append(f"{target} = {' + '.join(terms)}")
            expected |= literals_by_name["pwd"]
        text = "\n".join(lines)
        assert {
            text[start:end] for start, end, *_ in _trace_sensitive_literals(text)
        } == expected
