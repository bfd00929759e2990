"""Write SQL scripts of any size in parallel, as part files to execute in filename order::

zcat -f <script>/[a-z]* | mysql <database>
"""

from __future__ import annotations

import gzip
from collections.abc import Callable

from pyspark.sql import DataFrame

from issuemill.sources.files import Location

# Scripts are UTF-8 with backslash escapes, and insert explicit ids in arbitrary order.
SESSION_SETTINGS = """\
SET NAMES utf8mb4;
SET SESSION sql_mode = 'STRICT_ALL_TABLES,NO_AUTO_VALUE_ON_ZERO';
SET SESSION time_zone = '+00:00';
SET SESSION foreign_key_checks = 0;
"""


def write_script(
    folder: Location,
    name: str,
    statements: DataFrame,
    *,
    head: str,
    tail: Callable[[], str],
    compress: bool,
) -> Location:
    """Write ``head``, one line per row of ``statements`` in order, and then ``tail()``.

    The script is staged and renamed once complete. An existing script is rotated to a dated name.
    """
    script = folder.entry(name)

    def write_part(stem: str, text: str) -> None:
        if compress:
            (staging_dir / f"{stem}.sql.gz").write_bytes(gzip.compress(text.encode()))
        else:
            (staging_dir / f"{stem}.sql").write_bytes(text.encode())

    with folder.new_folder(f"{name}.pending") as staging_dir:
        write_part("head", head)
        statements.write.mode("append").text(
            staging_dir.path, "gzip" if compress else "none"
        )
        write_part("tail", tail())
    if script.exists():
        script.rotate(script.modified_at())
    staging_dir.rename_to(script)
    return script
