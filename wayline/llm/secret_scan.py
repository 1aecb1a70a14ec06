"""Detect credentials in source code, configuration and prose.

Three regular expressions cover the simple cases. In addition, a lexer parses common assignment syntaxes into
name/literal pairs, and constants are propagated through variable references and concatenations. Each literal is then
scored by the most sensitive name it flows into and by how closely it resembles a credential. For example, in

    head = "tr0ub4dor"; login = head + "&3xq"; db.password = login

both literals are detected, although neither appears next to a sensitive keyword.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm import corpus
from wayline.llm.batches import make_row_udf, struct_list_type
from wayline.operators.frames import let

# Maps each kind to (pattern, minimum secret length). The pattern's only capture group is the secret.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "literal")

# Sensitivity weights for names normalized to snake_case. The first matching rule applies.
_NAME_RULES = (
    (
        re.compile(
            r"_(file|path|dir|url|uri|name|id|type|len|length|size|count|field|label|prompt|header|env)_$"
        ),
        0.0,
    ),
    (re.compile(r"_(public|primary|foreign|sort|cache)_key_"), 0.0),
    (
        re.compile(
            r"pass_?(word|wd|phrase)|(secret|_pwd|credentials?|(private|api|access|signing)_?key)_"
        ),
        1.0,
    ),
    (re.compile(r"_(token|bearer|auth|authorization|pass)_"), 0.9),
    (re.compile(r"_(key|salt|signature|dsn)_"), 0.6),
)
# Placeholder values that are not real secrets.
_PLACEHOLDER = r"^(?:[<\[{%]|\$[{(]|(.)\1*+$)|(?i:change_?me|example|placeholder|redacted|your[_ -]|x{5})"

_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""<(?P<tag>{_NAME})>(?=[^<\n]*+</)                       # an XML element
    | (?<![\w.-]) (?:
      (?:(?<=\#)define|ENV|setenv) [ \t]++ (?P<declared>{_NAME}) [ \t]++ (?!=)
    | (?:key|name) ["']? [ \t]*+ [=:] [ \t]*+ ["']? (?P<keyed>{_NAME}) ["']? ,? \s*+
      ["']? value ["']? [ \t]*+ [=:] [ \t]*+                    # a name and a value side by side
    | -{{0,2}} (?P<name>{_NAME}) ["']? \]? [ \t]*+              # a variable, key or option
      (?: :[ \t]*+ [&\w.\[\]]++ [ \t]++ (?==) )?                # a type annotation
      (?: := | => | <- | =(?!=) | :(?![:/]) ) [ \t]*+ )""",
    re.VERBOSE | re.ASCII,
)
_LITERAL_PREFIX = r"(?: (?:\(|\\(?=\s)) \s*+ )? [bfru]{0,2}"
_INNER_TERM = re.compile(
    rf"""{_LITERAL_PREFIX} (?P<quote>\"{{3}}|'{{3}}) (?P<block>(?s:.*?)) (?P=quote)
    | {_LITERAL_PREFIX} (?P<mark>["'`]) (?P<string>(?:(?!(?P=mark))[^\\\n]|\\.)*+) (?P=mark)
    | (?P<bare>(?:\$\{{[\w.-]++\}}|[^\s"'`,;=:<>(){{}}\[\]])++ ={{0,2}}+) (?![(\[])""",
    re.VERBOSE,
)
# Outside other literals, a term may also be a YAML block scalar.
_TERM = re.compile(
    rf"""[|>] [-+]? [ \t]*+ \r?\n (?P<indent>[ \t]++) (?P<scalar>[^\r\n]*+ (?: \r?\n (?P=indent) [^\r\n]*+ )*+)
    | {_INNER_TERM.pattern}""",
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"""\s*+(?:\+|\|\||\.(?=\s))\s*+|[ \t]*+(?=["'])""")
_BRACKETED_CONCATENATION = re.compile(rf"""{_CONCATENATION.pattern}|\s*+(?=["'])""")
_URL_PASSWORD = re.compile(r"""://[^\s/:@"']*+:([^\s/@"']++)@""")
_ASSIGNMENT_MARKERS = ("=", ":", "<", "#define", "ENV", "setenv")
_INTERPOLATION = re.compile(rf"\$?\{{({_NAME})\}}|\$([A-Za-z_]\w*)", re.ASCII)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CODE_WORD = re.compile(r"[A-Za-z_.]+")

_CANDIDATES_TYPE = pa.struct(
    {
        "matches": struct_list_type(
            start=pa.int32(), rank=pa.int32(), end=pa.int32(), match_start=pa.int32()
        ),
        "literals": struct_list_type(
            start=pa.int32(),
            value=pa.string(),
            target=pa.string(),
            weight=pa.float64(),
            folded_length=pa.int32(),
        ),
    }
)
_MIN_SECRET_LENGTH = 6


def scan_secrets(docs: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Add a `secrets` column listing the secrets detected in each row, overwriting any existing column of that name.

    Each secret has a `kind` from `KINDS`, the `start` and exclusive `end` code point offsets of its value, a `score`
    and, for literals, the sensitive `target` name. Pattern matches score 1, and literals they fully cover are not
    reported again. Secrets are sorted by start, then kind; different kinds may overlap. `match_start` is the offset of
    the full match: the name for kind `assign`, otherwise the value.

    Null and empty texts have no secrets. Texts are never truncated, duplicate rows get the same result, and an empty
    corpus returns no rows. No shuffle is required.
    """
    find_candidates_udf = make_row_udf(_find_candidates, _CANDIDATES_TYPE)
    matches_sql = """transform(
        found.matches, m -> struct(m.start, m.rank, m.end, 1D AS score, string(NULL) AS target, m.match_start))"""
    literals = F.transform(
        "found.literals",
        lambda literal: F.struct(
            literal["start"].alias("start"),
            F.lit(KINDS.index("literal")).alias("rank"),
            (literal["start"] + F.length(literal["value"])).alias("end"),
            (
                literal["weight"]
                * _credential_score(literal["value"], literal["folded_length"])
            ).alias("score"),
            literal["target"].alias("target"),
            literal["start"].alias("match_start"),
        ),
    )
    sorted_spans = F.sort_array(
        F.concat(
            F.expr(matches_sql),
            F.filter(literals, lambda span: span["score"] >= min_score),
        )
    )
    secrets = F.transform(
        sorted_spans,
        lambda span: F.struct(
            F.lit(list(KINDS))[span["rank"]].alias("kind"),
            *(
                span[name].alias(name)
                for name in ("start", "end", "score", "target", "match_start")
            ),
        ),
    )
    return corpus.unpack_rows(
        let(corpus.join_findings(docs), found=find_candidates_udf("text")),
        secrets=secrets,
    )


def redact_secrets(
    text: Column | str, secrets: Column | str, mask: str = "<SECRET>"
) -> Column:
    """Replace each secret in `text` with `mask`, using a single mask for overlapping secrets. Nulls are preserved."""

    def mask_spans(raw_text: str | None, spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [raw_text[cursor : span["start"]], mask]
            cursor = max(cursor, span["end"])
        return raw_text and "".join([*parts, raw_text[cursor:]])

    return make_row_udf(mask_spans, pa.string())(F.make_valid_utf8(text), secrets)


def _credential_score(value: Column, folded_length: Column) -> Column:
    """Score how closely a literal resembles a credential, from 0 to 1.

    Values score higher with more character classes, more distinct characters and no spaces or tabs.
    """
    n_char_classes = sum(
        value.rlike(char_class).cast("int")
        for char_class in ("[a-z]", "[A-Z]", "[0-9]", r"[^\p{L}0-9\s]")
    )
    complexity = F.least(
        F.lit(1.0),
        0.4
        + 0.15 * n_char_classes
        + 0.01 * F.size(F.array_distinct(F.split(value, ""))),
    )
    is_excluded = (folded_length < _MIN_SECRET_LENGTH) | value.rlike(_PLACEHOLDER)
    is_prose = value.rlike("[ \t]") & ~value.contains("PRIVATE KEY")
    return (
        F.when(is_excluded, 0.0).when(is_prose, complexity * 0.4).otherwise(complexity)
    )


def _find_candidates(text: str) -> tuple[list[tuple], list[tuple]]:
    """Return the pattern matches in `text` and any other literals that flow into a sensitive name."""
    matches = [
        (match.start(1), rank, match.end(1), match.start())
        for rank, (pattern, min_length) in enumerate(_PATTERNS.values())
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    if not any(marker in text for marker in _ASSIGNMENT_MARKERS):
        return matches, []
    match_mask = bytearray(len(text))
    for start, _, end, _ in matches:
        match_mask[start:end] = b"\1" * (end - start)
    return matches, [
        (start, text[start:end], *rest)
        for start, end, *rest in _trace_sensitive_literals(text)
        if 0 in match_mask[start:end]
    ]


@dataclass
class _Assignment:
    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["_Assignment | str"] = field(default_factory=list)
    length: int = 0
    claimed: bool = False


def _parse_statements(text: str) -> Iterator[tuple[str, list[re.Match]]]:
    """Yield each assignment's target name and right-hand-side terms. A term's value is its last matched group.

    A statement ends where the next begins, and a statement nested in a literal ends with that literal. The text is
    therefore scanned once per quoting level, regardless of how long its expression chains are.
    """
    targets = list(_TARGET.finditer(text))
    enclosing_ends = [None] * len(targets)
    for idx, target in enumerate(targets):
        term_pattern, end = (
            (_INNER_TERM, enclosing_ends[idx])
            if enclosing_ends[idx]
            else (_TERM, len(text))
        )
        concat_pattern = (
            _BRACKETED_CONCATENATION
            if text.startswith("(", target.end())
            else _CONCATENATION
        )
        terms, separator, next_idx = [], target, idx + 1
        while separator and (term := term_pattern.match(text, separator.end(), end)):
            terms.append(term)
            separator = concat_pattern.match(text, term.end(), end)
            while next_idx < len(targets) and targets[next_idx].start() < term.end():
                if targets[next_idx].end() < term.end():
                    enclosing_ends[next_idx] = term.end()
                else:
                    separator = None
                next_idx += 1
        yield target[target.lastgroup], terms
    yield from (
        ("url.password", [password]) for password in _URL_PASSWORD.finditer(text)
    )


def _resolve_assignments(text: str) -> Iterator[_Assignment]:
    """Yield each assignment with its literals and sources.

    A source is the latest assignment to a referenced name, or the name itself if it is not yet defined. `length` is
    the length after constant folding, with each source's contribution capped at `_MIN_SECRET_LENGTH`.
    """
    bindings: dict[str, _Assignment] = {}
    for target, terms in _parse_statements(text):
        assignment = _Assignment(target)
        for term in terms:
            value = term[term.lastindex]
            if term.lastgroup == "bare" and (
                value in bindings or _CODE_WORD.fullmatch(value)
            ):
                references = [value]
            else:
                references = [
                    braced or plain for braced, plain in _INTERPOLATION.findall(value)
                ]
                if _INTERPOLATION.sub("", value):
                    assignment.literals.append(term.span(term.lastindex))
                    assignment.length += len(value)
            assignment.sources += [bindings.get(name, name) for name in references]
            assignment.length += sum(
                min(bindings[name].length, _MIN_SECRET_LENGTH)
                for name in references
                if name in bindings
            )
        bindings[target] = assignment
        yield assignment


def _trace_sensitive_literals(text: str) -> Iterator[tuple[int, int, str, float, int]]:
    """Yield `(start, end, target, weight, folded_length)` for each literal that flows into a sensitive name.

    If a literal flows into several names, `target` is the most sensitive one.
    """
    assignments = list(_resolve_assignments(text))
    # Configuration files may reference a name before defining it.
    first_assignments = {
        assignment.name: assignment for assignment in reversed(assignments)
    }
    weights = {name: _score_name_sensitivity(name) for name in first_assignments}
    for target in sorted(
        (candidate for candidate in assignments if weights[candidate.name]),
        key=lambda candidate: -weights[candidate.name],
    ):
        stack = [target]
        while stack:
            source = stack.pop()
            source = (
                first_assignments.get(source) if isinstance(source, str) else source
            )
            if source and not source.claimed:
                source.claimed = True
                stack += source.sources
                length = max(target.length, source.length)
                yield from (
                    (*span, target.name, weights[target.name], length)
                    for span in source.literals
                )


def _score_name_sensitivity(name: str) -> float:
    normalized_name = "_".join(["", *_NAME_WORD.findall(name), ""]).lower()
    return next(
        (weight for pattern, weight in _NAME_RULES if pattern.search(normalized_name)),
        0.0,
    )
