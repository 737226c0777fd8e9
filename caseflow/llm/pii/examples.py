"""Synthetic training data for an unlabelled corpus, built by injecting random PII values into its excerpts.

The excerpts teach the tagger what non-PII text looks like in that corpus. The injected values include formats
that the regex patterns cannot detect, and hard negatives such as dates and prices, which stay unlabelled.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from caseflow.llm.pii.patterns import Span, encode_symbols, find_pattern_spans

Example = tuple[str, list[Span]]

# Template syntax: {d3} expands to three random digits, {h8-20} to 8 to 20 hex digits, and {a|b} to either option.
_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
# (prefix, value) template pairs for each kind. Only the value is labelled.
_PII_TEMPLATES = {
    "email": [
        ("", "{l2-9}{.|_|}{l0-7}{d0-3}@{l3-8}{d0-1}{.example|}.{com|org|net|de|co.uk}"),
        (
            "",
            "{l3-9}{.|}{d0-2}{ [at] | (at) |[at]|(at)}{l3-8}{ [dot] | (dot) |[dot]|.}{com|org|net}",
        ),
    ],
    "ip": [
        ("", "{1|}{d1-2}.{1|}{d1-2}.{1|}{d1-2}.{1|}{d1-2}"),
        ("", "{h4}:{h3-4}:{h0-4}:{h1-4}:{h2-4}:{h4}"),
    ],
    "card": [
        ("", "{d15-16}"),
        ("", "{d4} {d4} {d4} {d4}"),
        ("", "{d4}-{d4}-{d4}-{d4}"),
    ],
    "phone": [
        ("", "{+1 |}({d3}) {d3}-{d4}"),
        ("", "{d3}-{d3}-{d4}"),
        ("", "{d3}.{d3}.{d4}"),
        ("", "{+44 |+49 |0}{d2-4} {d3-4} {d4}"),
    ],
    "secret": [
        ("{token|secret|api_key|password|passwd}{=| = |: }{\"|'|}", "{h12-40}"),
        ("{token|secret|api_key|password|passwd}{=| = |: }{\"|'|}", "{m10-32}"),
        ("", "{AKIA|ASIA}{k16}"),
        ("", "{ghp_|sk-|xoxb-}{m20-36}"),
    ],
    "id_number": [("", "{d3}-{d2}-{d4}"), ("", "{DE|GB|FR|NL}{d18-22}")],
}
_NEGATIVE_TEMPLATES = [
    "{19|20}{d2}-{0|1}{d1}-{d2}",
    "{d1-2}{/|.}{d1-2}{/|.}{19|20}{d2}",
    "{19|20}{d2}{-|, | }{19|20}{d2}",
    "{d1-2}:{d2}{| am|:00}",
    "{v|Version |version |CC BY-NC |}{d1-2}.{d1}{|.|.1}",
    "{$|€|#|(|}{d1-7}{|%|)|.|,}",
    "{$|}{d1-3},{d3}{|,000|.50}",
    "{https://|www.}{l3-9}.{com|org}/{l0-8}{d0-4}",
    "{l2-8}{=| = |: |_}{l0-6}{d0-3}",
    "{token|secret|password}{ |, |. }{l2-9}",
    "{u3-22}{|!!|.}",
    "{l12-70}",
    "{                        |\n\n\n}",
]
_CONTEXT_CHARS = 60


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int
) -> Iterator[Example]:
    """Yield ``count`` short texts with their spans: about 50% with PII, 30% with a hard negative, 20% with neither."""
    rng = random.Random(seed)
    templates = [
        (kind, *template)
        for kind, kind_templates in _PII_TEMPLATES.items()
        for template in kind_templates
    ]
    for _ in range(count):
        words = rng.choice(excerpts or [""]).split(" ")
        midpoint = len(words) // 2
        before = " ".join([*words[:midpoint], ""])[-_CONTEXT_CHARS:]
        after = " ".join(["", *words[midpoint:]])
        injected_spans, draw = [], rng.random()
        if draw < 0.5:
            kind, prefix, template = rng.choice(templates)
            prefix = _fill_template(prefix, rng)
            value = _fill_template(template, rng)
            injected_spans = [
                Span(kind, len(before + prefix), len(before + prefix + value))
            ]
            suffix = (
                prefix[-1]
                if prefix.endswith(('"', "'"))
                else rng.choice(["", "", "", ".", ","])
            )
            injected_text = prefix + value + suffix
        else:
            injected_text = (
                _fill_template(rng.choice(_NEGATIVE_TEMPLATES), rng)
                if draw < 0.8
                else ""
            )
        text = before + injected_text + after[not injected_text : _CONTEXT_CHARS]
        yield text, [*find_pattern_spans(encode_symbols(text)), *injected_spans]


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if "|" in match[1]:
            return rng.choice(match[1].split("|"))
        min_len, _, max_len = match[1][1:].partition("-")
        return "".join(
            rng.choices(
                _ALPHABETS[match[1][0]],
                k=rng.randint(int(min_len), int(max_len or min_len)),
            )
        )

    return re.sub(r"\{([^}]*)\}", expand_placeholder, template)
