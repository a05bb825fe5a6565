"""Command line of the preflight check: ``python -m molarflow.preflight <tables>``.

Prints the message of every required storage path, the overall result last, and
exits with 1 if a path failed.
"""

import sys

from .plans.storage import preflight_report
from .session import build_session


def main(argv: list[str]) -> int:
    if len(argv) != 1:
        print("usage: python -m molarflow.preflight <tables_path>", file=sys.stderr)
        return 1
    spark = build_session(app_name="molarflow-preflight")
    try:
        last = None
        for row in preflight_report(spark, argv[0]).orderBy("uri", "is_file").toLocalIterator():
            if row.uri is None:
                last = row
            else:
                print(row.message)
        print(last.message)
    finally:
        spark.stop()
    return int(last.level == "ERROR")


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
