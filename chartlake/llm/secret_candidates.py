"""Find candidate credentials in text. Most matches are false positives."""

import re
from collections.abc import Iterator

# Prefixes of JWTs and of API keys for well-known services.
KNOWN_PREFIX = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|hf_|npm_|[rs]k_live_|sk-|xox[abprs]-|eyJ)"
# Keywords that indicate a credential.
CREDENTIAL_WORD = (
    r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer)"
)

CONTEXT_CHARS = 60

_TOKEN_CHAR = r"[A-Za-z0-9+/_-]"
# Each named group captures the value of one kind of candidate.
_CANDIDATE_PATTERN = re.compile(
    rf"""
    (?P<private_key>-----BEGIN[A-Z ]{{1,20}}PRIVATE[ ]KEY[A-Z ]{{0,6}}-----
        (?:(?:\s|\\n)+[A-Za-z0-9+/=]{{16,}})+
        (?:(?:\s|\\n)+[A-Za-z0-9+/=]{{0,15}}(?:\s|\\n){{0,9}}-----END[A-Z ]{{1,40}}-----)?)
    | ://[^\s:/@]{{1,64}}:(?P<url_password>[^\s/@]+)@
    | (?i:{CREDENTIAL_WORD})["']?[ \t]{{0,20}}(?::=|=>|[:=])[ \t]{{0,20}}["']?
        (?!(?i:bearer|basic)\s)(?P<assignment>[^\s"',;&]{{6,}})
    | (?<![A-Za-z0-9])(?P<service_key>{KNOWN_PREFIX}[A-Za-z0-9_-]{{16,}}(?:\.[A-Za-z0-9_-]{{10,}})*)
    | (?<!{_TOKEN_CHAR})(?!{_TOKEN_CHAR}*?/{KNOWN_PREFIX})(?={_TOKEN_CHAR}*?(?:[0-9]|[a-z][A-Z]))
        (?P<token>{_TOKEN_CHAR}{{16,}}={{0,2}})
    """,
    re.VERBOSE,
)

# Any text with a candidate also matches this pattern, which is much cheaper to evaluate.
CANDIDATE_PREFILTER = rf"[0-9:=]|[a-z][A-Z]|-----BEGIN|{KNOWN_PREFIX}"


def find_candidates(text: str) -> Iterator[dict]:
    """Yield the non-overlapping candidates in `text`, each with context from the same line."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastgroup)
        yield {
            "kind": match.lastgroup,
            "start": start,
            "value": text[start:end],
            "before": text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2],
            "after": text[end : end + CONTEXT_CHARS].partition("\n")[0],
        }
