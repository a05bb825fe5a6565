"""Stage 2 as a command: ``python -m molarflow.infer <features> <results>``.

Reads stage-1 JSON Lines with the declared four-field schema, keeps SUCCESS
records, writes one inference record per record as JSON Lines and replaces
the results folder.  Empty input gives empty output.
"""

import sys

USAGE = "usage: python -m molarflow.infer <input_path> <output_path>"


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print(USAGE, file=sys.stderr)
        return 1
    from .plans.jobs import inference_folder
    from .session import build_session
    spark = build_session(app_name="molarflow-infer")
    try:
        inference_folder(spark, argv[0], argv[1])
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
