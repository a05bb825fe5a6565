"""Physical plans: the default stages stay in the JVM, filters reach the
scan, and skew-prone aggregations are hash aggregates."""

from molarflow.operators import poses
from molarflow.operators.stages import infer_records, preprocess_files
from molarflow.plans import jobs

from .conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_stages_have_no_python(spark):
    tables = data_dir("sf0.01")
    files = spark.read.parquet(f"{tables}/scan_files.parquet")
    stage1 = plan(preprocess_files(files))
    stage2 = plan(infer_records(preprocess_files(files)))
    for text in (stage1, stage2):
        assert "Python" not in text and "MapInArrow" not in text


def test_raw_folder_filter_reaches_the_scan(spark):
    text = plan(jobs.raw_files(spark, data_dir("sf0.01")))
    # Plan strings shorten long literals, so only the start is matched.
    assert "PushedFilters: [IsNotNull(path), IsNotNull(length), " \
        "StringStartsWith(path,s3://dentscan-raw-east" in text


def test_pose_maxima_aggregate_before_the_shuffle(spark):
    events = spark.read.parquet(f"{data_dir('sf0.01')}/pose_events.parquet")
    text = plan(poses.current_pose(events))
    # Map-side partial aggregation: a busy jaw is reduced before the shuffle.
    assert "partial_max" in text and "Exchange" in text


def _exchange_outputs(df):
    """Output column types of every shuffle exchange in the physical plan."""
    root = df._jdf.queryExecution().executedPlan()
    if root.nodeName() == "AdaptiveSparkPlan":
        root = root.initialPlan()
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if "Exchange" in node.nodeName() and "Broadcast" not in node.nodeName():
            out = node.output()
            found.append([out.apply(i).dataType().typeName()
                          for i in range(out.size())])
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return found


def test_file_bodies_never_reach_a_shuffle(spark):
    from molarflow.plans import volumes
    from molarflow.sources import stl
    tables = data_dir("sf0.01")
    listing = spark.read.parquet(f"{tables}/scan_files.parquet")
    for df in (volumes.intensity_range(spark, tables),
               stl.vertices(stl.mesh_elements(listing))):
        exchanges = _exchange_outputs(df)
        assert exchanges, "expected at least one shuffle"
        assert all("binary" not in types for types in exchanges)


def test_the_exchange_check_sees_shuffled_bytes(spark):
    listing = spark.read.parquet(f"{data_dir('sf0.01')}/scan_files.parquet")
    shuffled = listing.dropDuplicates(["path"])
    assert any("binary" in types for types in _exchange_outputs(shuffled))


def _queries_reading_bytes():
    from molarflow.plans import jobs, meshes, records, storage, studies, volumes
    return [storage.duplicate_content, storage.file_type_summary,
            records.text_features, jobs.raw_files, records.stage_latency,
            volumes.intensity_histogram, volumes.volume_geometry,
            volumes.bone_components, meshes.mesh_edge_check, meshes.jaw_contacts,
            meshes.posed_vertex_intensity, studies.study_overview]


def test_no_query_shuffles_file_bodies(spark):
    tables = data_dir("sf0.01")
    for query in _queries_reading_bytes():
        exchanges = _exchange_outputs(query(spark, tables))
        assert all("binary" not in types for types in exchanges), query.__name__
