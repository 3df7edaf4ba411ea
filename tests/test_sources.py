"""Raw file readers on small files written by the tests.

Names, ids, titles and events written by these tests are made up for the tests.
"""

import json
import os

from playlake.sources import files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_song_json_one_record_per_file_at_any_depth(spark, scratch):
    # Made-up catalogue records.
    rec = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
           "artist_location": "", "artist_name": "Ä \"quoted\"", "song_id": "SO1", "title": "a/b", "duration": 1.5,
           "year": 0}
    _write(os.path.join(scratch, "song_data/A/B/C/TR1.json"), json.dumps(rec, indent=2))
    _write(os.path.join(scratch, "song_data/A/TR2.json"), json.dumps({**rec, "song_id": "SO2"}))
    _write(os.path.join(scratch, "song_data/A/notes.txt"), "not a record")
    df = files.scan_song_json(spark, os.path.join(scratch, "song_data"))
    rows = sorted(df.collect(), key=lambda r: r["song_id"])
    assert [r["song_id"] for r in rows] == ["SO1", "SO2"]
    assert rows[0]["artist_name"] == 'Ä "quoted"' and rows[0]["title"] == "a/b" and rows[0]["year"] == 0
    assert rows[0]["src_file"].endswith("song_data/A/B/C/TR1.json")


def test_log_json_keeps_listener_id_text(spark, scratch):
    # Made-up events: the listener id as a number, as a string and empty.
    lines = [{"page": "NextSong", "userId": 7, "ts": 1}, {"page": "NextSong", "userId": "7", "ts": 2},
             {"page": "Home", "userId": "", "ts": 3}]
    _write(os.path.join(scratch, "log_data/2024/12/2024-12-02-events.json"),
           "\n".join(json.dumps(x) for x in lines) + "\n")
    df = files.scan_log_json(spark, os.path.join(scratch, "log_data"))
    assert sorted((r["ts"], r["userId"]) for r in df.collect()) == [(1, "7"), (2, "7"), (3, "")]
    assert df.columns[0] == "src_file"


def test_event_csv_reads_all_directories_and_awkward_text(spark, scratch):
    header = ",".join(["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                       "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId"])
    # Made-up rows: a comma, a doubled quote, a newline and outer spaces inside quoted fields.
    row1 = '" A, B ","Logged In","Ann","F","0","Lee","1.5","free","Town, ST","PUT","NextSong","1.7E12","3",' \
           '"say ""hi""\nagain","200","17","7"'
    row2 = '"","Logged In","Bo","M","1","Ro","","paid","City, ST","GET","Home","1.7E12","3","","200","18","8"'
    _write(os.path.join(scratch, "event_data/a/2024-12-02-events.csv"), header + "\n" + row1 + "\n")
    _write(os.path.join(scratch, "event_data/b/2024-12-03-events.csv"), header + "\n" + row2 + "\n")
    df = files.scan_event_csv(spark, os.path.join(scratch, "event_data"))
    rows = sorted(df.collect(), key=lambda r: r["ts"])
    assert len(rows) == 2
    assert rows[0]["artist"] == " A, B " and rows[0]["song"] == 'say "hi"\nagain'
    assert rows[1]["artist"] is None or rows[1]["artist"] == ""


def test_list_files_counts_bytes_without_reading(spark, scratch):
    _write(os.path.join(scratch, "x/one.json"), "{}\n")
    _write(os.path.join(scratch, "x/y/two.json"), "{}\n{}\n")
    got = sorted((os.path.basename(r["src_file"]), r["bytes"]) for r in files.list_files(
        spark, os.path.join(scratch, "x"), "*.json").collect())
    assert got == [("one.json", 3), ("two.json", 6)]
