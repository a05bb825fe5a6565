"""Stage 1 as a command: ``python -m molarflow.preprocess <raw> <features>``.

Reads the raw folder as binary files (not recursively), writes one feature
record per file as JSON Lines and replaces the features folder.  A file that
fails becomes a FAILED record; it never fails the run.
"""

import sys

USAGE = "usage: python -m molarflow.preprocess <input_path> <output_path>"


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print(USAGE, file=sys.stderr)
        return 1
    from .plans.jobs import preprocess_folder
    from .session import build_session
    spark = build_session(app_name="molarflow-preprocess")
    try:
        preprocess_folder(spark, argv[0], argv[1])
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
