"""An index client that records requests to files, standing in for a search server."""

import json
import os
import time
import uuid


class RecordingIndex:
    """Factory and client in one: every call writes one small file under ``folder``."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self):
        return self

    def add(self, documents):
        with open(os.path.join(self.folder, f"add-{uuid.uuid4().hex}.json"), "w") as f:
            json.dump([time.time_ns(), documents], f)

    def delete(self, ids):
        self.add([{"id": i, "deleted": True} for i in ids])

    def commit(self):
        open(os.path.join(self.folder, f"commit-{uuid.uuid4().hex}"), "w").close()

    def requests(self):
        sizes = []
        for name in os.listdir(self.folder):
            if name.startswith("add-"):
                with open(os.path.join(self.folder, name)) as f:
                    sizes.append(len(json.load(f)[1]))
        return sorted(sizes, reverse=True)

    def contents(self):
        """Documents by id after all requests, a later one replacing an earlier one."""
        found = []
        for name in os.listdir(self.folder):
            if name.startswith("add-"):
                with open(os.path.join(self.folder, name)) as f:
                    found.append(json.load(f))
        docs = {doc["id"]: doc for _, documents in sorted(found, key=lambda r: r[0]) for doc in documents}
        return {i: doc for i, doc in docs.items() if "deleted" not in doc}

    def commits(self):
        return sum(1 for n in os.listdir(self.folder) if n.startswith("commit-"))


class RecordingStore:
    """A key-value client that records each request to a file, standing in for a store server."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self):
        return self

    def set_many(self, pairs):
        with open(os.path.join(self.folder, f"set-{uuid.uuid4().hex}.json"), "w") as f:
            json.dump(pairs, f)

    def requests(self):
        out = []
        for name in os.listdir(self.folder):
            if name.startswith("set-"):
                with open(os.path.join(self.folder, name)) as f:
                    out.append(json.load(f))
        return out
