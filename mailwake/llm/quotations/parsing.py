"""Split a message into unquoted text and quote levels, and hash the passages at each level."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from xxhash import xxh3_64_intdigest

PARSED_SCHEMA = (
    "text string, passages array<struct<level: int, passage: long, weight: double>>"
)
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct({"level": pa.int32(), "passage": pa.int64(), "weight": pa.float64()})
)

_QUOTE_PREFIX_RE = re.compile(r"(?:[ \t]{0,3}>)++ ?")
# Attribution lines, "Original Message" separators and quoted headers from English, French, German and Spanish clients.
_ATTRIBUTION_RE = re.compile(
    r"(?=.{0,300}$).*\b(?:wrote|writes|a écrit|schrieb\b.*|escribió) ?:\s*"
)
_SEPARATOR_RE = re.compile(
    r"-{2,}+ ?(?:Original Message|Message d'origine|Ursprüngliche Nachricht|Mensaje original) ?-++\s*",
    re.I,
)
_QUOTED_HEADER_RE = re.compile(
    r"(?:From|Sent|Date|To|Cc|Subject|De|Envoyé|À|Objet|Von|Gesendet|An|Betreff|Enviado|Para|Asunto) ?:"
)
_SENTENCE_END_RE = re.compile(r"[.!?]\s|[。！？]|\n\s*\n")
_WORD_RE = re.compile(r"\w+")


def parse_messages(texts: pa.Array) -> pa.RecordBatch:
    """Return each message's unquoted ``text`` and the hashed ``passages`` of all its quote levels."""
    split_messages = [split_quote_levels(text) for text in texts.tolist()]
    unquoted_texts = pa.array(
        [levels.get(0, "") for levels in split_messages], pa.string()
    )
    return pa.record_batch(
        {
            "text": unquoted_texts,
            "passages": pa.array(
                [list(_hash_passages(levels)) for levels in split_messages],
                _PASSAGES_ARROW_TYPE,
            ),
        }
    )


def split_quote_levels(message: str) -> dict[int, str]:
    """Map each quote level to its text, without quote prefixes or attribution lines. Level 0 is the unquoted text."""
    lines_by_level: dict[int, list[str]] = defaultdict(list)
    prev_level, blank_lines = 0, []
    for level, line in _iter_lines_with_level(message):
        if not line.strip():
            blank_lines.append("")
            continue
        if (
            level > prev_level
            and lines_by_level[prev_level]
            and _ATTRIBUTION_RE.fullmatch(lines_by_level[prev_level][-1])
        ):
            lines_by_level[prev_level].pop()
            while lines_by_level[prev_level] and not lines_by_level[prev_level][-1]:
                lines_by_level[prev_level].pop()
        lines_by_level[level] += [*(blank_lines if level == prev_level else [""]), line]
        prev_level, blank_lines = level, []
    return {
        level: "\n".join(lines).strip("\n")
        for level, lines in lines_by_level.items()
        if lines
    }


def _iter_lines_with_level(message: str) -> Iterator[tuple[int, str]]:
    """Yield ``(quote level, line)`` pairs, skipping separators and the headers that follow them.

    Lines after a separator are one level deeper, until a line has fewer ``>`` markers than the separator had.
    """
    separator_depths: list[int] = []
    in_headers = False
    for line in message.replace("\r\n", "\n").split("\n"):
        prefix = _QUOTE_PREFIX_RE.match(line)
        depth, line = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        while separator_depths and separator_depths[-1] > depth:
            separator_depths.pop()
        if _SEPARATOR_RE.fullmatch(line):
            separator_depths.append(depth)
            in_headers = True
        elif not (in_headers := in_headers and bool(_QUOTED_HEADER_RE.match(line))):
            yield depth + len(separator_depths), line


def _hash_passages(levels: dict[int, str]) -> Iterator[tuple[int, int, float]]:
    """Yield ``(level, hash, weight)`` for each passage, ignoring line wrapping, case and punctuation.

    Sentences are weighted by their share of the level and match trimmed quotes. The full level is also hashed, alone
    and with the level it replies to, to distinguish messages that share sentences or even all their unquoted text.
    """
    sentences_by_level = {
        level: _split_sentences(text) for level, text in levels.items()
    }
    for level, sentences in sentences_by_level.items():
        if level_text := " ".join(sentences):
            weights = defaultdict(float, {f"\n{level_text}": 1.0})
            if quoted_sentences := sentences_by_level.get(level + 1):
                weights[f"\n{level_text}\n{' '.join(quoted_sentences)}"] = 3.0
            for sentence in sentences:
                weights[sentence] += (len(sentence) + 1) / (len(level_text) + 1)
            yield from (
                (level, xxh3_64_intdigest(key.encode()) - (1 << 63), weight)
                for key, weight in weights.items()
            )


def _split_sentences(text: str) -> list[str]:
    segments = _SENTENCE_END_RE.split(unicodedata.normalize("NFC", text).casefold())
    return [
        " ".join(words) for segment in segments if (words := _WORD_RE.findall(segment))
    ]
