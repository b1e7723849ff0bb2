"""Secret detection: fixed patterns plus compression novelty.

Three patterns find assignments, access keys and long hexadecimal strings.
Other strings are candidates if a sensitive word stands shortly before them.
Strings that only a dot or a line end parts from such a one belong to it, as the
lines of a private key or the parts of a web token do, and are taken as one.
Each is measured by the bytes it adds when zstandard compresses it between its
neighbouring text, primed with a dictionary of common identifiers: names, paths
and prose are mostly predicted, random keys are not.
"""

from __future__ import annotations

import bisect
import itertools
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?:(?<![A-Za-z0-9+/_=-])(?!(?<=\\)n)|(?<=\\n))[A-Za-z0-9+/_=-]{20,}")     # not the n of an escaped line end
SENSITIVE = re.compile(r"auth|bearer|cookie|credential|key|passphrase|passwd|password|private|pwd|secret|session|signature|token",
                       re.ASCII | re.IGNORECASE)
# What may stand between the parts of one secret: a dot, or a line end with the marks of
# quoted and escaped text around it.  Parts between dots can be short.
LINE_END = r"""(?:[\x20\t"'+,>]*(?:\\r)?(?:\\n?|\r?\n))"""
BETWEEN = re.compile(rf"""(?:\.[A-Za-z0-9+/_=-]{{1,19}})*\.|{LINE_END}{{1,2}}[\x20\t"'+,>]*""")
# Short last lines: padded, or in front of the end mark of a key block.
LAST_LINES = re.compile(rf"(?:{LINE_END}[\x20\t>]*[A-Za-z0-9+/=]{{1,19}}){{1,2}}(?:(?<==)(?![A-Za-z0-9+/_=-])|(?={LINE_END}[\x20\t>]*n?-----END))")
# The start of a key block with its header lines, which can be longer than ``NEAR``.
KEY_START = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----\s*(?:[A-Za-z-]+: [^\n]*\n\s*)*")
NEAR = 48           # characters before a candidate in which a sensitive word counts
AROUND = 400        # characters on either side that the compressor has seen
NOVEL_SHARE = 0.7   # added bytes per character from which a candidate is reported

# Common words of identifiers, configuration keys and paths.
IDENTIFIERS = """
access account action address admin alias application archive array async attribute author backup base batch
binary body boolean branch bucket buffer build byte cache callback category channel character child class client
cluster code column command comment commit common component config configuration connection console constant
container content context control controller count create credential current custom data database date debug
default delete description destination development device directory document domain download driver element email
enable encoding endpoint environment error event example exception execute export expression extension factory
field file filter format function gateway generate get global group handler hash header height hidden host html
http https identifier image implementation import index information initialize input instance integer interface
internal item iterator javascript key language layout length level library license link list listener local
location login manager master memory message metadata method model module monitor name namespace network node
notification number object operation option output package page parameter parent parse password path pattern
payload permission pipeline platform plugin policy port position prefix primary private process product production
profile project property protocol provider proxy public query queue random reference region register release remote
repository request resource response result return role root route runtime schema script search secret section
security select sequence server service session settings signature source spark stack staging state static status
storage stream string structure style subject subscription suffix system table target template test text thread
timeout timestamp title token transaction transform type update upload user username utility validate value variable
vector version view virtual warehouse webhook width window worker workspace write
"""


class SecretScanner:
    """Finds the secrets of one text after another."""

    def __init__(self):
        words = IDENTIFIERS.split()
        names = " ".join(words) + " " + "_".join(words) + "".join(w.title() for w in words)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            names.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def added_share(self, text: str, start: int, end: int) -> float:
        """Compressed bytes that a string adds to its neighbourhood, per character."""
        before, after = text[max(0, start - AROUND):start], text[end:end + AROUND]
        def size(s):
            return len(self.compressor.compress(s.encode("utf-8", "replace")))

        return (size(before + text[start:end] + after) - size(before + after)) / (end - start)

    @staticmethod
    def _candidates(text: str, known: list[tuple[str, int, int]]) -> list[list[tuple[int, int]]]:
        """Strings in sensitive surroundings and outside the known spans, each as the spans of its parts."""
        key_starts = {m.end() for m in KEY_START.finditer(text)} if "-----BEGIN" in text else ()
        found: list[list[tuple[int, int]]] = []
        known = sorted((start, end) for _, start, end in known)
        furthest = list(itertools.accumulate((end for _, end in known), max))
        before = None       # end of the last string, if it was in sensitive surroundings
        joined = False      # whether that string is the last one in ``found``
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            follows = before is not None and BETWEEN.fullmatch(text, before, start) is not None
            if not (follows or start in key_starts or SENSITIVE.search(text, max(0, start - NEAR), start)):
                before = None
                continue
            before = end
            earlier = bisect.bisect_left(known, (end,))
            if earlier and furthest[earlier - 1] > start:
                joined = False
                continue
            if follows and joined:
                found[-1].append((start, end))
            else:
                found.append([(start, end)])
            joined = True
        return found

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) in characters, by start and then in the order of ``KINDS``."""
        found = []
        if not text:
            return found
        if "=" in text or ":" in text:
            found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        if "AKIA" in text:
            found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
        longest = max(map(len, text.split()), default=0)
        if longest >= 32:
            found += [("hex", *m.span()) for m in HEX.finditer(text)]
        if longest >= 20 and SENSITIVE.search(text):
            for parts in self._candidates(text, list(found)):
                start, end = parts[0][0], parts[-1][1]
                if len(parts) > 1 or text.startswith(("\n", "\r", "\\"), end):
                    last = LAST_LINES.match(text, end)
                    end = last.end() if last else end
                if self.added_share(text, start, end) >= NOVEL_SHARE:
                    found.append(("novel", start, end))
                elif len(parts) > 1:
                    found += [("novel", a, b) for a, b in parts if self.added_share(text, a, b) >= NOVEL_SHARE]
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    def redact(self, text: str | None) -> str | None:
        """The text with every secret replaced by ``[SECRET]``; touching spans become one."""
        if text is None:
            return None
        out, at = [], 0
        for _, start, end in self.scan(text):
            if start > at or not out:
                out += [text[at:start], "[SECRET]"]
            at = max(at, end)
        return "".join(out) + text[at:]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row.

    Spans are in characters of the whole text, ends exclusive.  Null and empty
    texts have none; repeated rows give repeated results.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def convert(batches):
        scanner = SecretScanner()
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in scanner.scan(t)]
                     for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, spans)], names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        convert, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; all rows and columns stay."""
    def convert(batches):
        scanner = SecretScanner()
        for batch in batches:
            at = batch.schema.get_field_index("text")
            clean = pa.array([scanner.redact(t) for t in batch.column(at).to_pylist()], pa.string())
            yield batch.set_column(at, batch.schema.field(at).with_type(pa.string()), clean)

    return docs.mapInArrow(convert, docs.schema)
