"""Training in one barrier stage: its tasks keep the rows of one or more workers each and
average the workers' parameters among themselves, so that a round costs no Spark job.

Tasks pass bytes through files in the shared work folder. Every round ends with a state
file, from which another run can go on: parameters, optimiser state and what has been
scored so far."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import BarrierTaskContext

F32 = np.float32
#: Workers whose mini-batches of a round are fitted at the same time.
TOGETHER = 12


class Folder:
    """A folder that the driver and all workers reach, by any address that Arrow reads
    (local or mounted paths, hdfs, s3, gs). Files appear whole or not at all."""

    def __init__(self, address: str):
        self.files, self.path = fs.FileSystem.from_uri(address)

    def put(self, name: str, *parts: bytes) -> None:
        path = f"{self.path}/{name}"
        self.files.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with self.files.open_output_stream(f"{path}.part") as out:
            for part in parts:
                out.write(part)
        self.files.move(f"{path}.part", path)

    def get(self, name: str, start: int = 0, length: int | None = None) -> bytes:
        with self.files.open_input_file(f"{self.path}/{name}") as file:
            return file.read_at(file.size() - start if length is None else length, start)

    def wait(self, name: str, start: int = 0, length: int | None = None) -> bytes:
        """As ``get``, once the file is there. All tasks of a barrier stage run at the same
        time, and Spark ends them together if one fails."""
        pause = 0.001
        while True:
            try:
                return self.get(name, start, length)
            except FileNotFoundError:
                time.sleep(pause)
                pause = min(pause * 1.2, 0.05)

    def names(self, folder: str) -> list[str]:
        found = self.files.get_file_info(fs.FileSelector(f"{self.path}/{folder}", allow_not_found=True))
        return sorted(f.base_name for f in found if f.type == fs.FileType.File and not f.base_name.endswith(".part"))

    def drop(self, name: str) -> None:
        self.files.delete_file(f"{self.path}/{name}")


@dataclass
class State:
    """Where a run stands after a round: what comes next, and all that has been reported."""

    vector: np.ndarray  # parameters, then optimiser state
    epoch: int
    round: int = 0
    iteration: int = 0
    scores: list = field(default_factory=list)  # (epoch, value)
    history: list = field(default_factory=list)  # (epoch, round, workers, examples, loss)

    def pack(self) -> tuple[bytes, bytes]:
        facts = {k: v for k, v in vars(self).items() if k != "vector"}
        head = json.dumps(facts).encode()
        return len(head).to_bytes(8, "little") + head, self.vector.tobytes()

    @staticmethod
    def unpack(data: bytes) -> State:
        size = int.from_bytes(data[:8], "little") + 8
        return State(np.frombuffer(data[size:], F32).copy(), **json.loads(data[8:size]))


def last_state(folder: Folder) -> State | None:
    """The newest state that was stored whole."""
    names = folder.names("states")
    return State.unpack(folder.get(f"states/{names[-1]}")) if names else None


def store_state(folder: Folder, state: State) -> str:
    name = f"states/{state.epoch:06d}-{state.round:09d}-{len(state.scores):06d}"
    folder.put(name, *state.pack())
    return name


class Peers:
    """What one worker gives to the others and gets from them, step by step."""

    def __init__(self, folder: Folder, area: str, rank: int, count: int):
        self.folder, self.area, self.rank, self.count = folder, area, rank, count
        self.step, self.mine = 0, []

    def _put(self, name: str, *parts: bytes) -> None:
        self.folder.put(f"{self.area}/{name}", *parts)
        self.mine.append((self.step, f"{self.area}/{name}"))

    def share(self, facts: list) -> list[list]:
        """The facts of all workers. Whoever shares has read all files of the step before,
        so those of this worker can go."""
        self.step += 1
        self._put(f"{self.step}-{self.rank}", json.dumps(facts).encode())
        found = [json.loads(self.folder.wait(f"{self.area}/{self.step}-{r}")) for r in range(self.count)]
        for step, name in self.mine:
            if step < self.step:
                self.folder.drop(name)
        self.mine = [m for m in self.mine if m[0] >= self.step]
        return found

    def average(self, vector: np.ndarray, votes: list[int]) -> np.ndarray:
        """The mean of all votes, where ``vector`` is the sum of this task's own ones. Each task
        averages one part of it for all, so none reads more than two vectors' worth of bytes."""
        voters = [r for r, n in enumerate(votes) if n]
        if self.rank in voters:
            self._put(f"{self.step}-vector-{self.rank}", vector.tobytes())
        cuts = [len(vector) * r // self.count for r in range(self.count + 1)]
        low, high = cuts[self.rank], cuts[self.rank + 1]
        parts = [np.frombuffer(self.folder.wait(f"{self.area}/{self.step}-vector-{r}", 4 * low, 4 * (high - low)), F32) for r in voters]
        self._put(f"{self.step}-mean-{self.rank}", (np.sum(parts, axis=0, dtype=np.float64) / sum(votes)).astype(F32).tobytes())
        return np.concatenate([np.frombuffer(self.folder.wait(f"{self.area}/{self.step}-mean-{r}"), F32) for r in range(self.count)])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix, cut or filled with zeros to ``width``."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(F32, copy=False)
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    out = np.zeros((len(column), width), F32)
    if len(sizes) and (sizes == sizes[0]).all():
        own = flat.reshape(len(column), sizes[0])[:, :width]
        out[:, : own.shape[1]] = own
        return out
    for i, values in enumerate(column):
        own = values.values.to_numpy(zero_copy_only=False)[:width]
        out[i, : len(own)] = own
    return out


def shares(batches: Iterator[pa.RecordBatch], n_in: int, n_out: int) -> Iterator[tuple]:
    """``turn, features, labels, weights`` of rows with these columns, sorted by turn."""
    held: list[tuple[np.ndarray, ...]] = []
    current = None
    for batch in batches:
        turns = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(turns)) + 1).tolist(), len(turns)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start == end:
                continue
            if held and turns[start] != current:
                yield current, *map(np.concatenate, zip(*held, strict=True))
                held = []
            current = int(turns[start])
            part = batch.slice(start, end - start)
            held.append((_matrix(part.column(1), n_in), _matrix(part.column(2), n_out), part.column(3).to_numpy()))
    if held:
        yield current, *map(np.concatenate, zip(*held, strict=True))


@dataclass(frozen=True)
class Task:
    """What all workers of a stage are told."""

    folder: str
    passes: tuple[tuple[int, str], ...]  # epochs and their phases
    n_rounds: int
    n_workers: int
    keep_epochs: bool = False
    unscored: int | None = None  # an epoch that isn't scored, as the run is cut off there


def run_share(task: Task, build, fit, score):
    """The function of one task, which goes on from the last state in the folder. It does the
    work of one or several workers, up to TOGETHER at a time, and adds up what they learned.

    Rows come by their turn: round times ``n_workers``, plus worker.
    ``build`` makes the network, ``fit`` runs some workers' mini-batches of a round and ``score``
    gives the summed weight and score of a block of test rows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = BarrierTaskContext.get()
        rank, names = context.partitionId(), context.allGather(uuid.uuid4().hex)
        folder = Folder(task.folder)
        peers = Peers(folder, f"exchange/{names[0]}", rank, len(names))
        net, now = build(), last_state(folder)
        scored = {epoch for epoch, _ in now.scores}
        passes = [(epoch, phase) for epoch, phase in task.passes if epoch >= now.epoch and epoch not in scored]
        rows = shares(batches, net.n_in, net.n_out)
        if len(passes) > 1:
            rows = list(rows)
        stored: list[str] = []

        def store() -> None:
            if rank == 0:
                stored.append(store_state(folder, now))
                for name in stored[:-1]:
                    folder.drop(name)
                del stored[:-1]

        for epoch, phase in passes:
            if epoch != now.epoch:
                now.epoch, now.round = epoch, 0
                if epoch == 1:  # supervised training starts with an empty optimiser state
                    now.iteration = 0
                    now.vector[net.size :] = 0
            source = iter(rows)
            block = next(source, None)
            while now.round < task.n_rounds:
                while block and block[0] < now.round * task.n_workers:
                    block = next(source, None)
                learned, fitted = None, []  # summed parameters; examples, batches and loss of each worker
                while block and block[0] < (now.round + 1) * task.n_workers:
                    some = []
                    while block and block[0] < (now.round + 1) * task.n_workers and len(some) < TOGETHER:
                        some.append((block[0] % task.n_workers, *block[1:]))
                        block = next(source, None)
                    vector, losses = fit(net, now.vector, some, epoch, now.round, now.iteration, phase)
                    learned = vector if learned is None else np.add(learned, vector, out=learned)
                    fitted += [(len(share[1]), len(own), float(np.mean(own))) for share, own in zip(some, losses, strict=True)]
                told = peers.share(fitted)
                everyone = [worker for workers in told for worker in workers]
                if everyone:
                    now.vector = peers.average(learned, [len(workers) for workers in told])
                    sure = [(n, loss) for n, _, loss in everyone if np.isfinite(loss)]
                    loss = sum(n * v for n, v in sure) / sum(n for n, _ in sure) if sure else None
                    now.history.append((epoch, now.round, len(everyone), sum(n for n, _, _ in everyone), loss))
                    now.iteration += max(b for _, b, _ in everyone)
                now.round += 1
                store()
            if task.keep_epochs and epoch and rank == 0:
                folder.put(f"epochs/{epoch:06d}", now.vector[: net.size].tobytes())
            if epoch and epoch != task.unscored:
                n = total = 0
                while block:  # test rows follow the last round
                    if block[0] >= task.n_rounds * task.n_workers:
                        more, value = score(net, now.vector[: net.size], *block[1:])
                        n, total = n + more, total + value
                    block = next(source, None)
                n, total = (sum(values) for values in zip(*peers.share([float(n), float(total)]), strict=True))
                now.scores.append((epoch, total / n if n else None))
                store()
        yield pa.RecordBatch.from_pydict({"epochs": [len(passes)]})

    return work
