"""Generate secret tagger training data by injecting secrets and hard negatives into real passages.

All credentials are randomly generated in the formats used by public services. None are real.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

_ALPHABETS = {
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url": string.ascii_letters + string.digits + "-_",
    "upper": string.ascii_uppercase + string.digits,
    "lower": string.ascii_lowercase + string.digits,
    "hex": "0123456789abcdef",
    "digit": string.digits,
    "letter": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "sign": "!#%&*@$",
}

# Template syntax: <kind n> and <kind n-m> expand to random characters, <word> to a corpus word.
_SELF_IDENTIFYING_SECRETS = (
    "ghp_<alnum 36>",
    "github_pat_<alnum 22>_<alnum 59>",
    "glpat-<url 20>",
    "xoxb-<digit 12>-<digit 12>-<alnum 24>",
    "sk_live_<alnum 24>",
    "sk-<alnum 32-48>",
    "AIza<url 35>",
    "AKIA<upper 16>",
    "ASIA<upper 16>",
    "npm_<alnum 36>",
    "SG.<url 22>.<url 43>",
    "eyJ<url 17-33>.eyJ<url 30-80>.<url 43>",
    "<alnum 28-64>",
    "<base64 40-64>",
    "<hex 32-64>",
)
_GENERIC_SECRETS = (
    "<alnum 8-24>",
    "<lower 12-32>",
    "<upper 12-40>",
    "<hex 16-30>",
    "<base64 22-43>=",
    "<alnum 4-8><sign 1><alnum 4-8>",
    "<Word><digit 2-4><sign 1><alnum 2-5>",
    "<word><digit 2-4>",
    "<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",
)
_PLACEHOLDERS = (
    "true",
    "null",
    "${<WORD>_<WORD>}",
    "<word>",
    "<word>.<word>()",
    "<digit 1-4>",
)
_VERSIONED_NAMES = (
    "<capital 2-3>v<digit 1-2>",
    "<capital 1><letter 2-5><digit 1-2>",
    "<WORD>_<capital 2-3><letter 0-1><digit 1-3>",
)
_NON_SECRET_VALUES = (
    *_VERSIONED_NAMES,
    "<digit 1-19>",
    "<digit 1-3>.<digit 1-3>.<digit 1-3>.<digit 1-3>",
    "+<digit 1-2> (<digit 3>) <digit 3>-<digit 4>",
    "<digit 4>-<digit 2>-<digit 2>T<digit 2>:<digit 2>:<digit 2>Z",
    "v<digit 1>.<digit 1-2>.<digit 1-2>",
    "<word>.<digit 2>@<word><digit 1>.example.com",
    "https://<word>.example.org/<word>/<digit 2-6>",
    "<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",
    "#<hex 6>",
    "<hex 7-12>",
    "<word><Word><Word><Word>",
    "<Word><Word><digit 1-3><Word>",
    "<WORD>_<WORD>",
    "<word><digit 1-3>",
    "<word><word><word>",
)
_SECRET_NAMES = """
    password passwd pwd pass passphrase secret token key api_key apikey access_key secret_key
    private_key client_secret auth auth_token access_token credential credentials db_password
""".split()
_OTHER_NAMES = """
    name user username host port path url id request_id uuid version commit color date timeout mode
    email phone class title <word> <word>_<word>
""".split()
_ASSIGNMENTS = (
    '{name} = "{value}"',
    "{name} = '{value}';",
    "{name}={value}",
    "{name} = {value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "the {name} is {value}",
    "?{name}={value}&",
)
_CREDENTIAL_CONTEXTS = (
    "Authorization: Bearer {value}",
    "postgres://<word>:{value}@<word>.example.com/<word>",
)
_EXTENSIONS = {
    "prose": ("", "", ".txt", ".md"),
    "settings": ("", ".env", ".yaml", ".json", ".py", ".sh"),
    "program": ("", "", ".py", ".js", ".java"),
}

# Ordinary source code often mentions keys and tokens, and its identifiers mix case and digits.
_PROGRAM_WORDS = """
    self cls get set data value name type file line text item list map index node error result args
    read write parse next new any all none str int bytes len object class method default option
    header buffer stream handler address network encode decode format config context the is a of to
""".split()
_IDENTIFIERS = (
    *["<word>", "<word>_<word>", "{name}"] * 5,
    *_VERSIONED_NAMES,
    "_<word>",
    "<word>_<word>_<word>",
    "<Word>",
    "<Word><Word>",
    "<Word><Word><Word><Word>",
    "<word><Word><Word>",
    "<WORD>_<WORD>",
    "<capital 2-5><Word><Word>",
    "<capital 2-3>v<digit 1><Word>",
    "<capital 2-4><digit 1-4>",
    "<capital 2-4><digit 1-3>_<WORD>",
    "<Word><digit 1-3><Word>",
    "<letter 1-4><digit 1-4>",
    "<letter 2-3><digit 3-4>_<digit 1-2>",
    "<letter 1><digit 2><word>",
    "<word>2<word>",
    "0x<hex 2-8>",
    "<digit 1-10>",
)
_STATEMENTS = (
    "{name} = @",
    "{name} = @.@(@)",
    "{name} = @[@]",
    "self.{name} = @",
    "@ = @(@, {name}=@)",
    "@ = @.@",
    "@ = '@'",
    "'@': '@.@',",
    '"@", "@",',
    "def @(self, {name}, @=None):",
    "class @(@.@):",
    "if {name} is @:",
    "if not {name}:",
    "for {name}, @ in @.@():",
    "return @(@) + @",
    "raise @('@ {name} @ @')",
    "from @.@ import @",
    "# The {name} is @ @, see @ @.",
    "# https://@.example.org/@/@-@.html#@",
    "const @ = new @(@);",
    "@ = @[@:@] * (<digit 1>*<letter 1>/<capital 1>)",
    '@(@, @="<word>", @="<letter 3-5>-<digit 1-2>")',
    '@ = "%s%s: %<capital 1>:%<capital 1> {@:0<digit 1>d}" % @',
    "<Word> @ <word> @ <word>.",
    "@",
    "@ = b'\\x<hex 2>\\x<hex 2>\\u<hex 4>'",
)
_LITERALS = (
    '{name} = "{value}"',
    "{name} = '{value}'",
    '<word>({name}="{value}")',
    *_CREDENTIAL_CONTEXTS,
)


class Example(NamedTuple):
    """A training example: text, file name, and the start and end offsets of each secret.

    If the text is an excerpt, ``file_kind`` describes the full file.
    """

    text: str
    file_name: str
    spans: list[tuple[int, int]]
    file_kind: int | None = None


def generate_synthetic_example(
    passage: str, rng: Random, file_kind: int | None = None
) -> Example:
    """Inject random values into a prose passage, or into config or code built from its words."""
    words = re.findall("[a-z]{2,}", passage.lower()) or _OTHER_NAMES[:-2]
    (text_type,) = rng.choices(list(_EXTENSIONS), weights=[5, 2, 3])
    parts = []
    contexts = _ASSIGNMENTS + _CREDENTIAL_CONTEXTS
    separator = "\n"
    if text_type == "prose":
        parts = [(word, "", "") for word in passage.split(" ")]
        separator = " "
    elif text_type == "program":
        words, contexts = words[:10] + _PROGRAM_WORDS, _LITERALS
        parts = [
            (_generate_statement(words, rng), "", "") for _ in range(rng.randint(4, 10))
        ]
        separator += " " * rng.choice([0, 4, 8])
    for _ in range(rng.randint(1, 6) if text_type == "settings" else rng.randint(0, 3)):
        parts.insert(
            rng.randint(0, len(parts)), _generate_insertion(words, contexts, rng)
        )
    text, spans = "", []
    for prefix, secret, suffix in parts:
        if secret:
            spans.append((len(text + prefix), len(text + prefix + secret)))
        text += prefix + secret + suffix + separator
    file_name = rng.choice(_EXTENSIONS[text_type])
    return Example(
        text.rstrip(), file_name, spans, file_kind if text_type == "prose" else None
    )


def _generate_statement(words: Sequence[str], rng: Random) -> str:
    line = re.sub("@", lambda _: rng.choice(_IDENTIFIERS), rng.choice(_STATEMENTS))
    return _fill_template(
        re.sub("{name}", lambda _: rng.choice(_SECRET_NAMES), line), words, rng
    )


def _generate_insertion(
    words: Sequence[str], secret_contexts: Sequence[str], rng: Random
) -> tuple[str, ...]:
    """Return a random (prefix, secret, suffix) tuple. The secret is empty for negative examples."""
    is_secret, contexts, names, values = rng.choice(
        [
            (True, ["{value}"], [""], _SELF_IDENTIFYING_SECRETS),
            (
                True,
                secret_contexts,
                _SECRET_NAMES + _OTHER_NAMES[-2:],
                _SELF_IDENTIFYING_SECRETS,
            ),
            (True, secret_contexts, _SECRET_NAMES, _GENERIC_SECRETS),
            (False, ["{value}"], [""], _NON_SECRET_VALUES),
            (False, _ASSIGNMENTS, _OTHER_NAMES, _NON_SECRET_VALUES + _PLACEHOLDERS),
            (False, (*_ASSIGNMENTS, "{name}", "{name}"), _SECRET_NAMES, _PLACEHOLDERS),
        ]
    )
    name = _fill_template(rng.choice(names), words, rng)
    name = name.upper() if rng.random() < 0.3 else name
    context = _fill_template(rng.choice(contexts), words, rng).replace("{name}", name)
    prefix, has_value, suffix = context.partition("{value}")
    value = _fill_template(rng.choice(values), words, rng) if has_value else ""
    return (prefix, value, suffix) if is_secret else (prefix + value, "", suffix)


def _fill_template(template: str, words: Sequence[str], rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        kind, min_length, max_length = match.groups()
        if min_length:
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(_ALPHABETS[kind], k=length))
        return {"word": str.lower, "Word": str.title, "WORD": str.upper}[kind](
            rng.choice(words)
        )

    return re.sub(r"<(\w+)(?: (\d+)(?:-(\d+))?)?>", expand_placeholder, template)
