"""Column expression for replacing text spans with placeholders."""

from __future__ import annotations

import codecs
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.llm.arrays import let


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each (start, end, kind) span in the text with ``<KIND>``.

    ``spans`` must be sorted by start and use code point offsets. Overlapping spans are merged and take the kind
    of the first. The text is sliced as UTF-32, since in UTF-8 every slice would have to scan from the beginning.
    """

    def replace_spans(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def render_through_span(span: Column, index: Column) -> Column:
            prev_end = F.zeroifnull(F.get(ends, index - 1))
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, render_through_span),
            slice_text(F.array_max(ends), F.length(text)),
        )

    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(F.sort_array(spans["end"]), partial(replace_spans, utf32)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
