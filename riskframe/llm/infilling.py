"""Fill-in-the-middle training texts: a middle stretch moves behind the text around it.

Cuts fall between units (a word with the white space before it), drawn by unit rank. To turn ranks into
places in the text, the units are kept in an indexable skip list: every link of an express lane carries how
many units and how many code points it spans. A descent adds up both and stops exactly at the cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskframe.llm.common import table
from riskframe.llm.words import text_blocks

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and percent of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
#: Links of a lane that one link of the lane above spans.
SPAN = 16

CUT = StructType([StructField(name, LongType()) for name in ("n", "prefix_chars", "middle_chars")])
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


class SkipList:
    """Units of a text in lanes of links; each link carries its width in units and in code points."""

    def __init__(self, code_points: np.ndarray) -> None:
        self.lanes = [(np.ones(len(code_points), np.int64), code_points)]
        while len(self.lanes[-1][0]) > SPAN:
            starts = np.arange(0, len(self.lanes[-1][0]), SPAN)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))

    def place(self, rank: int) -> int:
        """Code points before the unit of this rank (counted from 0); of all units for the rank after the last."""
        link = units = code_points = 0
        for unit_widths, code_point_widths in reversed(self.lanes):
            link *= SPAN
            while link < len(unit_widths) and units + unit_widths[link] <= rank:
                units += int(unit_widths[link])
                code_points += int(code_point_widths[link])
                link += 1
        return code_points


def unit_widths(data: np.ndarray) -> np.ndarray:
    """Code points of each unit of a text's UTF-8 bytes: white space and the word after it, or white space at the end."""
    if not len(data):
        return np.zeros(0, np.int64)
    space = _SPACE[data]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    starts_character = (data & 0xC0) != 0x80
    return np.add.reduceat(starts_character, np.concatenate([[0], ends]), dtype=np.int64)


@F.arrow_udf(CUT)
def cut_places(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Units of each text, and the widths of its prefix and middle when cut at the two draws modulo units + 1."""
    draws, out = np.stack([first.to_numpy(), second.to_numpy()]), np.zeros((3, len(texts)), np.int64)
    for start, _, data, ends in text_blocks(texts):
        for row, (begin, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True), start):
            widths = unit_widths(data[begin:end])
            low, high = sorted((draws[:, row] % (len(widths) + 1)).tolist())
            lanes = SkipList(widths)
            before = lanes.place(low)
            out[:, row] = len(widths), before, lanes.place(high) - before
    return pa.StructArray.from_arrays([pa.array(x) for x in out], CUT.names)


def fill_in_middle(docs: DataFrame, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, seed: int = 42) -> DataFrame:
    """Rearrange whole texts for infilling; every draw depends on the seed and doc_id alone.

    docs has doc_id and text; other columns are ignored, and repeated rows are each transformed alike.
    Returns doc_id, n (units), form, prefix_chars, middle_chars and output. The form is `plain` (output is the
    text, no widths) for the texts not drawn, empty and null ones, and those that hold a mark already;
    otherwise `spm` (suffix, prefix, middle) or `psm`. A null doc_id draws as empty text. An empty table
    gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    draw = [F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    text = F.col("text")
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draw[2] % 100 >= rearranged)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", form.alias("form"), cut_places(text, draw[0], draw[1]).alias("cut")).select("doc_id", "text", "form", "cut.*")
    after = F.col("prefix_chars") + F.col("middle_chars")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), F.col("prefix_chars").cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", (F.col("prefix_chars") + 1).cast("int"), F.col("middle_chars").cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", (after + 1).cast("int")))
    output = F.when(F.col("form") == "plain", text).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    width = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")]
    return rows.select("doc_id", "n", "form", *width, output.alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The exact text that an output was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents; digests of each output and of the text rebuilt from it stand for the texts."""
    rows = fill_in_middle(table(spark, data_dir, "documents"))
    digests = [F.sha2(c.cast("binary"), 256).alias(n) for c, n in (
        (F.col("output"), "output_sha256"), (original_text(F.col("output"), F.col("form")), "restored_sha256"))]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
