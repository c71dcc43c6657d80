from tests.support import reset_catalog, write_files
from tests.test_publish import write_year
from tripyard.cli import main

TRIPS = "PULocationID,DOLocationID,tip_amount\n1,2,9\n1,1,2\n2,1,9\n"
ZONES = "LocationID,Borough,Zone\n1,North,Harbor\n2,South,Market\n"


def test_load_and_query_in_separate_runs(spark, lake, tmp_path, capsys):
    input_dir = write_files(tmp_path, {"trips/green.csv.gz": TRIPS, "zones.csv": ZONES})
    storage_args = ["--lake", lake.root, "--database", lake.database]
    table_args = ["--trips", "green_taxi_trips", "--zones", "zones"]
    assert main(["watch", "green", f"{input_dir}/trips", *storage_args]) == 0
    assert (
        main(
            [
                "reload",
                "zone",
                f"{input_dir}/zones.csv",
                "--latest",
                "--table",
                "zones",
                *storage_args,
            ]
        )
        == 0
    )
    reset_catalog(lake)
    assert main(["max-tip", "Harbor", "--within-zone", *table_args, *storage_args]) == 0
    stdout = capsys.readouterr().out
    assert "Market" in stdout and "Harbor" not in stdout
    assert main(["labels", "green", *table_args, *storage_args]) == 0
    assert "North/Harbor" in capsys.readouterr().out


def test_supports_jdbc_database_instead_of_lake(spark, tmp_path, capsys):
    input_dir = write_files(tmp_path, {"green.csv": TRIPS, "zones.csv": ZONES})
    storage_args = ["--jdbc-url", f"jdbc:derby:{tmp_path}/database;create=true"]
    assert main(["ingest", "green", f"{input_dir}/green.csv", *storage_args]) == 0
    assert (
        main(
            [
                "reload",
                "zone",
                f"{input_dir}/zones.csv",
                "--trial",
                "--table",
                "taxi_zones",
                *storage_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "labels",
                "green",
                "--trips",
                "green_taxi_trips",
                "--zones",
                "taxi_zones",
                *storage_args,
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("North/Harbor") == 4


def test_failed_job_exits_with_status_one(spark, lake, tmp_path, caplog):
    source_args = [
        "--yellow",
        write_year(tmp_path / "yellow"),
        "--green",
        write_year(tmp_path / "green"),
    ]
    storage_args = ["--lake", lake.root, "--database", lake.database]
    assert (
        main(
            [
                "refresh",
                *source_args,
                "--zone",
                str(tmp_path / "absent.csv"),
                "--year",
                "2022",
                *storage_args,
            ]
        )
        == 1
    )
    assert caplog.messages[-1] == "could not refresh zone"
    assert main(["publish", "yellow", source_args[1]]) == 1
    assert caplog.messages[-1] == "missing settings: year, lake_root"


def test_plan_command_writes_result_to_table(spark, lake, folders):
    plan_args = [
        folders["sf0.001"],
        "--table",
        "audit",
        "--lake",
        lake.root,
        "--database",
        lake.database,
    ]
    assert main(["plan", "quality.trip_rule_audit", *plan_args]) == 0
    assert lake.read("audit").count() == 24
    assert main(["plan", "quality.no_such_audit", *plan_args]) == 1
