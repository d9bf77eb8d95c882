"""Versioned outputs with atomic commits.

Spark's ``overwrite`` mode deletes the old output before the new one is written. Here, every write goes to
a new subfolder and becomes visible only once a numbered manifest references it. If a job fails midway, the
previous version stays readable and rerunning the job completes the write. Concurrent writers to the same
folder are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from tastebridge.sources.filesystem import Folder, OwnedFolder


class NotPublishedError(LookupError):
    def __init__(self, path: str):
        super().__init__(f"{path} holds no complete version")


@dataclass(frozen=True)
class Version:
    """A snapshot of a folder: its data subfolders and writer metadata. Version 0 means nothing is published."""

    number: int = 0
    parts: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A folder whose contents are defined by its latest manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/_versions")
        self._latest = Version()
        self._written_here: dict[str, OwnedFolder] = {}

    @staticmethod
    def _manifest(version_id: int) -> str:
        return f"{version_id:010d}.json"

    def current(self) -> Version:
        version_id = self._latest.number or max(
            (int(name[:10]) for name in self._manifests.names()), default=0
        )
        while self._manifests.has(self._manifest(version_id + 1)):
            version_id += 1
        if version_id != self._latest.number:
            self._latest = Version(
                version_id,
                **json.loads(self._manifests.read_text(self._manifest(version_id))),
            )
        return self._latest

    def published(self) -> Version:
        """Return the current version, or raise :class:`NotPublishedError` if there is none."""
        version = self.current()
        if not version.number:
            raise NotPublishedError(self.path)
        return version

    def locations(self, version: Version) -> list[str]:
        """Return the paths of a version's data folders, which external tools can read directly."""
        return [f"{self.path}/{part}" for part in version.parts]

    def new_part(self) -> OwnedFolder:
        """Return a new data subfolder, which readers ignore until it is published by :meth:`commit`."""
        part = OwnedFolder(self.spark, self.path, "data")
        self._written_here[part.name] = part
        return part

    def commit(self, previous: Version, parts: Sequence[str], **notes: Any) -> None:
        """Publish ``parts`` as the next version after ``previous``.

        Parts written by this instance are deleted if neither version references them. Parts from earlier runs are kept.
        """
        manifest = json.dumps({"parts": list(parts), "notes": notes})
        self._manifests.create_text(self._manifest(previous.number + 1), manifest)
        self._latest = Version(previous.number + 1, **json.loads(manifest))
        for name in self._written_here.keys() - {*parts, *previous.parts}:
            self._written_here.pop(name).remove()

    def superseded(self) -> list[str]:
        """List data folders not referenced by the current version, for a retention job to clean up between writes."""
        unreferenced = set(Folder(self.spark, self.path).names()) - set(
            self.current().parts
        )
        return [
            f"{self.path}/{name}"
            for name in sorted(unreferenced)
            if name.startswith("data-")
        ]
