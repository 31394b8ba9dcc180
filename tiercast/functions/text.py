"""Text cleaning as native Spark column expressions.

All rules run inside the JVM as ``regexp_replace`` calls, so cleaning stays in
whole-stage code generation and needs no Python worker. The rules follow
Python ``re`` semantics on Unicode strings, written for Java's regex engine:

* word characters are letters, digits of any script and ``_`` (``W`` below);
  word boundaries are look-arounds on that class;
* white space is Python's ``str.isspace`` set (``S`` below);
* digits are any decimal digit (``\\p{Nd}``);
* ``.`` stops only at a line feed and ``$`` also matches before a final line
  feed (the ``d`` flag).

Patterns are built so that most positions of a text fail on their first
character: rules with several alternatives look at the possible first letters
before anything else, and lower-cased text is searched without case folding.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python's white-space set: tab .. carriage return, the four information
# separators, next-line, and every Unicode separator (Zs, Zl, Zp).
S = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
SPACES = "".join(filter(str.isspace, map(chr, range(0x10000))))
# Python's word characters: letters, digits of any script, underscore.
W = r"[\p{L}\p{N}_]"
NOT_AFTER_WORD = rf"(?<!{W})"  # a word starts here
NOT_BEFORE_WORD = rf"(?!{W})"  # a word ends here


_DOTLESS_I, _LONG_S = r"\x{131}", r"\x{17f}"


def _starting(letters: str, pattern: str) -> str:
    """``pattern``, tried only where one of ``letters``, with which all its matches start, stands."""
    return f"(?=[{letters}])(?:{pattern})"


def _word(alternatives: str) -> str:
    """``\\b(alternatives)\\b`` for alternatives that start and end with a word character."""
    first = "".join(sorted({a[0] for a in alternatives.split("|")}))
    return _starting(first, f"{NOT_AFTER_WORD}(?:{alternatives}){NOT_BEFORE_WORD}")


def _lowered(pattern: str) -> str:
    """``pattern`` (ASCII letters) for lower-cased text, ignoring case.

    Two letters stay apart from ASCII ones when lower-cased, though they equal them when
    case is ignored: the dotless i and the long s.
    """
    def widen(part: re.Match) -> str:
        letters = part[0].strip("[]")
        return f"[{letters}{_DOTLESS_I if re.search('i|a-z', letters) else ''}{_LONG_S if re.search('s|a-z', letters) else ''}]"

    return re.sub(r"\[[^]]*\]|[is]", widen, pattern)


# Reply and forward prefixes: sv, wg, ynt, fw, fwd anywhere, r and re at a word
# start, each before optional white space and a colon.
REPLY_PREFIX = _starting("swyfr", rf"sv{S}*:|wg{S}*:|ynt{S}*:|fwd?{S}*:|{NOT_AFTER_WORD}re?{S}*:")

# English month names, their three-letter forms (May has none) and weekdays.
MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"
MONTHS_SHORT = "jan|feb|mar|apr|jun|jul|aug|sep|oct|nov|dec"
WEEKDAYS = "monday|tuesday|wednesday|thursday|friday|saturday|sunday"

# Words that may follow "thank you for (your)" in a thank-you phrase.
THANKS_OBJECTS = "patience|cooperation|reply|response|contacting|availability|providing"

# Characters that survive the last noise rule: ASCII letters and digits, white
# space, and the three letters that equal ASCII letters when case is ignored
# (dotless i, long s, Kelvin sign).
KEEP_LAST = r"0-9a-zA-Z\x{131}\x{17f}\x{212a}\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"

CASELESS = "(?iu)"


@dataclass(frozen=True)
class NoiseRules:
    """The ordered noise rules applied to message bodies.

    ``support_vendor`` names the support company whose "support issue submit"
    subject line is removed (rule 3); ``phone_vendor`` names the phone maker of
    the "sent from my ... phone" signature (rule 14). Without a name the rule
    matches nothing.
    """

    support_vendor: str | None = None
    phone_vendor: str | None = None
    extra: tuple[str, ...] = field(default_factory=tuple)

    def patterns(self) -> list[str]:
        """The rules in order, for lower-cased text."""
        def lit(name: str | None) -> str | None:
            return None if not name else _quote(name.lower())

        support = lit(self.support_vendor)
        phone = lit(self.phone_vendor)
        rules = [
            _lowered(REPLY_PREFIX),  # 1
            r"[\[\]]",  # 2
            CASELESS + f"{support} support issue submit" if support else None,  # 3
            _lowered(_word("null|nan")),  # 4
            _lowered(_starting("fs", "from :|subject :|sent :")),  # 5
            # Whole words next to each other don't touch, so one search does for three rules.
            _lowered(_word(f"{MONTHS}|{MONTHS_SHORT}|{WEEKDAYS}")),  # 6, 7, 8
            r"\p{Nd}{2}[:.]\p{Nd}{2}",  # 9
            _lowered(_starting("x*", r"xxxxx@xxxx\.com|\*{5}\([a-z]+\)")),  # 10
            _lowered(_starting("d", rf"dear (?:customer|user)|^dear{NOT_BEFORE_WORD}")),  # 11
            _lowered(_word("hello|hallo|hi|hi there|good morning")),  # 12
            _lowered(rf"thank you(?: very much| very kindly| for (?:your )?(?:{THANKS_OBJECTS}))?"),  # 13
            CASELESS + f"sent from my {phone}(?: cell)? phone" if phone else None,  # 14
            _lowered("original message"),  # 15
            _lowered("customer support team"),  # 16
            _lowered("we apologize for the inconvenience"),  # 17
            r"\p{Nd}+",  # 18
        ]
        return [r for r in rules if r] + [CASELESS + r for r in self.extra]


def _quote(text: str) -> str:
    """Escape regex metacharacters of a literal."""
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def collapse_space(col: Column) -> Column:
    """Runs of white space become one space; leading and trailing space go."""
    return F.trim(F.regexp_replace(col, S + "+", " "))


def _blank_if_empty(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit(""))


def clean_content(col: Column | str, rules: NoiseRules = NoiseRules()) -> Column:
    """Normalise a message body for features.

    Lower-case, then every noise rule in order (ignoring case, each match
    replaced by one space), then remove everything but ASCII letters, digits
    and white space, and collapse white space. Null gives ``""``.
    """
    c = F.lower(_blank_if_empty(F.col(col) if isinstance(col, str) else col))
    for pattern in rules.patterns():
        c = F.regexp_replace(c, pattern, " ")
    c = F.regexp_replace(c, f"[^{KEEP_LAST}]+", " ")  # 19
    return collapse_space(c)


def clean_summary(col: Column | str) -> Column:
    """Lightly normalise a subject line.

    Lower-case, remove reply and forward prefixes (case-sensitive, on the
    lower-cased text), then square brackets, and collapse white space. Digits,
    punctuation and accents stay. Null gives ``""``.
    """
    c = F.lower(_blank_if_empty(F.col(col) if isinstance(col, str) else col))
    c = F.regexp_replace(c, REPLY_PREFIX, " ")
    c = F.regexp_replace(c, r"[\[\]]", " ")
    return collapse_space(c)


def scoring_text(summary: Column | str, content: Column | str, rules: NoiseRules = NoiseRules()) -> Column:
    """The text a model sees: cleaned summary, one space, cleaned content, trimmed."""
    return F.trim(F.concat(clean_summary(summary), F.lit(" "), clean_content(content, rules)))


# ---------------------------------------------------------------- replies

# Markers that open a quoted earlier message. Case-sensitive, tried in this
# order at each position:
#   a masked From/Sent/Subject header, "On ... wrote:", Re:/RE: at a word start,
#   a masked "Support issue submit" line, a trailing masked phone number.
REPLY_MARKERS = (
    rf"(?d)(?=[FOR*]|{S}\*)(?:"
    rf"From{S}?:{S}?xxxxx@xxxx\.com Sent{S}?:.{{30,70}}Subject{S}?:"
    r"|On.{30,60}wrote:"
    rf"|{NOT_AFTER_WORD}Re{S}?:|{NOT_AFTER_WORD}RE{S}?:"
    r"|\*{5}\(PERSON\) Support issue submit"
    rf"|{S}?\*{{5}}\(PHONE\){S}*$)"
)


@dataclass(frozen=True)
class Boilerplate:
    """Support-team sign-offs deleted from quoted fragments.

    ``vendor`` is the support company's name; the masked name ``*****(PERSON)``
    always counts as one. ``legal_sentence`` and ``french_signoff`` are the
    company's legal-entity sentence and French sign-off, when known.
    """

    vendor: str | None = None
    legal_sentence: str | None = None
    french_signoff: str | None = None

    def pattern(self) -> str:
        names = [r"\*{5}\(PERSON\)"] + ([_quote(self.vendor)] if self.vendor else [])
        v = "(?:" + "|".join(names) + ")"
        after_name = ["Customer Support team,?", "Kundenservice,?", "Soporte Servicio al Cliente,?"]
        if self.legal_sentence:
            after_name.append(_quote(self.legal_sentence))
        pattern = f"{v} (?:{'|'.join(after_name)})|Il tuo team ad {v}"
        if self.french_signoff:
            pattern += "|" + _quote(self.french_signoff)
        if self.vendor or self.french_signoff:
            return CASELESS + pattern
        return _starting(r"*Ii\x{130}\x{131}", CASELESS + pattern)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (Python's set). Looks at the ends only, however long the text."""
    return F.btrim(col, F.lit(SPACES))


def strip_boilerplate(col: Column | str, boilerplate: Boilerplate = Boilerplate()) -> Column:
    """Delete sign-offs (nothing left in place), then trim white space. Null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_space(F.regexp_replace(c, boilerplate.pattern(), ""))


def split_replies(col: Column | str) -> Column:
    """Array of the fragments between reply markers, empty ones included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, REPLY_MARKERS, -1)


# ---------------------------------------------------------------- blanks

def is_blank(col: Column | str) -> Column:
    """True when the text is null or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.regexp_like(c, F.lit(f"^{S}*$"))


# ---------------------------------------------------------------- accents

@F.pandas_udf(T.StringType())
def fold_accents(s: pd.Series) -> pd.Series:
    """NFKD-decompose and drop combining marks (Arrow-batched; no JVM equivalent)."""
    import unicodedata

    def fold(text):
        if text is None:
            return None
        norm = unicodedata.normalize("NFKD", text)
        if norm == text:
            return text
        return "".join(ch for ch in norm if not unicodedata.combining(ch))

    return s.map(fold)
