import subprocess
import sys

APPLICATION = """
import sys
from pathlib import Path
from pyspark.sql import SparkSession
from ridecast.llm.common import stored

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
assert stored(spark.range(5), "kept").count() == 5
try:
    stored(spark.range(5).selectExpr("raise_error('stopped') AS failed"), "failed").count()
except Exception:
    print(len(list(Path(sys.argv[1]).glob("ridecast/*"))))
"""


def test_intermediate_files_go_when_the_application_ends(tmp_path):
    done = subprocess.run([sys.executable, "-c", APPLICATION, str(tmp_path)], capture_output=True, text=True, check=True)
    assert done.stdout.split()[-1] == "2"
    assert list(tmp_path.glob("ridecast/*")) == []
