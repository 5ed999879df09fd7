import hashlib
import os

from shoreline.operators import snapshots as N
from shoreline.sources import objects as O


def test_object_files_become_upload_metadata(spark, scratch):
    root = os.path.join(scratch, "drop")
    os.makedirs(os.path.join(root, "2024", "03"))
    # made-up image bytes
    blobs = {"2024/03/a.png": b"\x89PNG\r\n\x1a\nfake", "2024/03/b.JPG": b"\xff\xd8\xff", "2024/03/c.txt": b"skip"}
    for rel, data in blobs.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    files = O.object_files(spark, root, "*.{png,PNG,jpg,JPG}")
    meta = {r["object_key"]: r for r in N.upload_metadata(O.as_uploads(files, root)).collect()}
    assert sorted(meta) == ["2024/03/a.png", "2024/03/b.JPG"]
    assert meta["2024/03/a.png"]["sha256"] == hashlib.sha256(blobs["2024/03/a.png"]).hexdigest()
    assert meta["2024/03/b.JPG"]["size_bytes"] == 3 and meta["2024/03/b.JPG"]["content_type"] == "image/jpeg"
