"""Type text for column definitions, alias types, sequences and the catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col, q

# Character and binary types whose length is shown; the n-types store two
# bytes per character, so their byte length is halved.
BYTE_LENGTH_TYPES = ("varchar", "char", "varbinary", "binary")
HALVED_LENGTH_TYPES = ("nvarchar", "nchar")
SCALE_TYPES = ("datetime2", "time", "datetimeoffset")
DECIMAL_TYPES = ("decimal", "numeric")

# Character types, which are masked as text and sorted as text.
CHARACTER_TYPES = ("char", "varchar", "nchar", "nvarchar", "text", "ntext", "sysname")

# Types that cannot be sorted, so they never take part in an export order.
UNSORTABLE_TYPES = ("text", "ntext", "image", "xml", "geometry", "geography")


def system_type_text(type_name, max_length, precision, scale) -> Column:
    """Spell a system type: ``[nvarchar](50)``, ``[decimal](9,4)``, ``[float](24)``."""
    t = col(type_name)
    lt = F.lower(t)
    ml, p, s = col(max_length), col(precision), col(scale)
    suffix = (
        F.when(lt.isin(*BYTE_LENGTH_TYPES, *HALVED_LENGTH_TYPES) & (ml == -1), F.lit("(max)"))
        .when(lt.isin(*BYTE_LENGTH_TYPES), F.concat(F.lit("("), ml.cast("string"), F.lit(")")))
        .when(lt.isin(*HALVED_LENGTH_TYPES),
              F.concat(F.lit("("), (ml / 2).cast("int").cast("string"), F.lit(")")))
        .when(lt.isin(*DECIMAL_TYPES),
              F.concat(F.lit("("), p.cast("string"), F.lit(","), s.cast("string"), F.lit(")")))
        .when(lt.isin(*SCALE_TYPES), F.concat(F.lit("("), s.cast("string"), F.lit(")")))
        .when((lt == "float") & (p != 53), F.concat(F.lit("("), p.cast("string"), F.lit(")")))
        .otherwise(F.lit(""))
    )
    return F.concat(q(t), suffix)


def column_type_text(type_name, type_schema_name, is_user_defined, max_length, precision,
                     scale) -> Column:
    """User types are schema-qualified; system types as ``system_type_text``."""
    return F.when(
        col(is_user_defined),
        F.concat(q(type_schema_name), F.lit("."), q(type_name)),
    ).otherwise(system_type_text(type_name, max_length, precision, scale))
