"""Model jobs: scoring, evaluation, export, training, search and the daily chain.

Rows come from the day's encoded samples (plans.encoding); the network runs
inside Spark tasks (models.deepfm). A model is stored as a table of
(version, tensor, row, vals) so it can be queried, versioned and loaded.
"""

from __future__ import annotations

import logging
import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.models import deepfm as DF
from ctrflow.models import network as N
from ctrflow.plans import dates as D
from ctrflow.plans import encoding as EN
from ctrflow.plans import storage as S
from ctrflow.plans.snapshots import SnapshotTable, table_root
from ctrflow.sources.tables import KEY, load_field_spec, read_table

log = logging.getLogger(__name__)

MODEL_TABLE = "deepfm_models"
CHECKPOINT_TABLE = "deepfm_checkpoints"
DEFAULT_LAYERS = (400, 400, 400)
FACTORS = 32
MODEL_SCHEMA = "tensor string, row long, vals array<float>, code string"
L2 = 0.0001


def _day(spark: SparkSession, root: str, run_date: str | None) -> str:
    return run_date or D.latest_run_date_from_samples(read_table(spark, root, "sample_train"))


def _encoded(spark: SparkSession, root: str, run_date: str) -> tuple[DataFrame, int, int]:
    """(encoded rows of day D, vocabulary size V, number of fields F)."""
    enc = EN.encoded_day(spark, root, run_date)
    spec = load_field_spec(spark, root)
    vocab = spark.read.parquet(S.partition_path(S.output_root(spark, EN.VOCAB_TABLE), "pt", D.compact(run_date)))
    return enc, vocab.count(), len(spec.active)


# -- fixed stand-in weights ------------------------------------------------------------------

def stand_in_penalty(spark: SparkSession, vocab_size: int, factors: int = FACTORS, kind: N.StandIn = N.StandIn()) -> dict[str, float]:
    """Half the squares (l2) and the absolute values (l1) of the stand-in's w and v over all ids, summed by Spark."""
    i, k = F.col("id"), F.sequence(F.lit(0), F.lit(factors - 1))
    weights = F.concat(F.array(((i * 7) % 17 - 8) / F.lit(64.0)),
                       F.transform(k, lambda k: ((i * 31 + k * 17) % 33 - 16) / F.lit(float(kind.v))))
    total = spark.range(vocab_size).select(weights.alias("x")).agg(
        F.sum(F.expr("aggregate(x, 0D, (a, x) -> a + x * x / 2)")).alias("l2"),
        F.sum(F.expr("aggregate(x, 0D, (a, x) -> a + abs(x))")).alias("l1")).first()
    return {name: total[name] or 0.0 for name in ("l2", "l1")}


def stand_in_table(spark: SparkSession, vocab_size: int, fields: int, factors: int = FACTORS,
                   layers: tuple[int, ...] = DEFAULT_LAYERS) -> DataFrame:
    """The stand-in model as (tensor, row, vals), generated by Spark from index formulas."""
    i = F.col("id")

    def floats(expr):
        return expr.cast("float")

    parts = [
        spark.range(1).select(F.lit("bias").alias("tensor"), i.alias("row"), F.array(F.lit(0.0).cast("float")).alias("vals")),
        spark.range(vocab_size).select(F.lit("w").alias("tensor"), i.alias("row"),
                                       F.array(floats(((i * 7) % 17 - 8) / F.lit(64.0))).alias("vals")),
        spark.range(vocab_size).select(F.lit("v").alias("tensor"), i.alias("row"), F.transform(
            F.sequence(F.lit(0), F.lit(factors - 1)),
            lambda k: floats(((i * 31 + k * 17) % 33 - 16) / F.lit(64.0))).alias("vals")),
    ]
    dims = [fields * factors, *layers]
    for layer, (a, b) in enumerate(zip(dims[:-1], dims[1:]), start=1):
        parts.append(spark.range(a).select(
            F.lit(f"hidden_{layer}").alias("tensor"), i.alias("row"),
            F.transform(F.sequence(F.lit(0), F.lit(b - 1)),
                        lambda u, layer=layer: floats(((i * 13 + u * 7 + layer) % 9 - 4) / F.lit(1024.0))).alias("vals")))
    parts.append(spark.range(dims[-1]).select(F.lit("output").alias("tensor"), i.alias("row"),
                                              F.array(floats(((i * 5) % 7 - 3) / F.lit(1024.0))).alias("vals")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def params_table(spark: SparkSession, params: N.DeepFMParams) -> DataFrame:
    """A trained model as (tensor, row, vals): one row per embedding row or weight-matrix row."""
    rows = []
    for name, arr in params.tensors().items():
        a = np.asarray(arr, np.float32)
        if name == "bias" or name.endswith("_bias"):
            rows.append((name, 0, a.ravel().tolist()))
        elif a.ndim == 1:
            rows.extend((name, r, [float(x)]) for r, x in enumerate(a))
        else:
            rows.extend((name, r, a[r].tolist()) for r in range(a.shape[0]))
    return spark.createDataFrame(rows, "tensor string, row long, vals array<float>")


def store_model(table: SnapshotTable, model: DataFrame, codes: list[str], version: str) -> DataFrame:
    """Stores a model version with its field codes; an earlier export of that version stays as version 'old'.

    The codes are a tensor of their own, 'fields': a row per field, in model order, without values.
    """
    fields = model.sparkSession.createDataFrame([("fields", i, None, c) for i, c in enumerate(codes)], MODEL_SCHEMA)
    table.change({version: model.withColumn("code", F.lit(None).cast("string")).unionByName(fields)}, keep_as={version: "old"})
    return read_model(table, version)


def read_model(table: SnapshotTable, version: str) -> DataFrame:
    """The weights of a stored version."""
    return table.read(version).where("tensor <> 'fields'").select(F.lit(version).alias("version"), "tensor", "row", "vals")


def model_table(spark: SparkSession, root: str, out_root: str | None = None) -> SnapshotTable:
    return SnapshotTable(spark, out_root or table_root(spark, MODEL_TABLE, root))


def export_model(spark: SparkSession, root: str, run_date: str | None = None,
                 out_root: str | None = None) -> DataFrame:
    """Exports the day's stand-in model as a dated, versioned table."""
    run_date = _day(spark, root, run_date)
    spec = load_field_spec(spark, root)
    vocab = EN.day_vocabulary(spark, root, run_date, spec)
    model = stand_in_table(spark, vocab.count(), len(spec.active))
    return store_model(model_table(spark, root, out_root), model, [f.code for f in spec.active], D.compact(run_date))


def dump_model_weights(spark: SparkSession, root: str, run_date: str | None = None,
                       out_root: str | None = None) -> DataFrame:
    """Every scalar of the day's exported model as (tensor, row, col, value).

    Reads the day's export as it is; only a day without one gets the stand-in model.
    """
    run_date, table = _day(spark, root, run_date), model_table(spark, root, out_root)
    version = D.compact(run_date)
    model = read_model(table, version) if version in table.parts() else export_model(spark, root, run_date, out_root)
    return model.select("tensor", "row", F.posexplode("vals").alias("col", "value")).select(
        "tensor", "row", F.col("col").cast("int"), "value")


def score_components(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Linear, pairwise and deep parts of the stand-in model's score for every va row of day D."""
    run_date = _day(spark, root, run_date)
    enc, V, Fn = _encoded(spark, root, run_date)
    va = enc.where(F.col("split") == "va")
    scored = DF.score(va, [KEY, "label"], stand_in=(V, Fn, FACTORS))
    return scored.select(KEY, "label", "linear", "interactions", "deep", "logit", "prob")


def score_deepfm(spark: SparkSession, root: str, run_date: str | None = None,
                 out_root: str | None = None) -> DataFrame:
    """Click probability of every va row of day D; writes one '%.6f' line per input line, in order."""
    run_date = _day(spark, root, run_date)
    enc, V, Fn = _encoded(spark, root, run_date)
    va = enc.where(F.col("split") == "va").withColumn("_order", F.monotonically_increasing_id())
    scored = DF.score(va, [KEY, "_order"], stand_in=(V, Fn, FACTORS)).select(
        KEY, "_order", "prob", F.format_string("%.6f", F.col("prob")).alias("prob_text"))
    out_root = out_root or S.output_root(spark, "deepfm_scores")
    path = S.partition_path(out_root, "pt", D.compact(run_date))
    scored.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.orderBy("_order").select("prob_text").write.mode("overwrite").text(f"{path}_text")
    return stored.select(KEY, "prob", "prob_text")


def evaluate_deepfm(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Validation loss (with the L2 penalty over all ids) and thresholded AUC of the stand-in model."""
    run_date = _day(spark, root, run_date)
    enc, V, Fn = _encoded(spark, root, run_date)
    va = enc.where(F.col("split") == "va")
    scored = DF.stored(DF.score(va, ["label"], stand_in=(V, Fn, FACTORS)))
    return DF.evaluate(scored, L2 * stand_in_penalty(spark, V)["l2"]).select("rows", "loss", "auc")


def trained_version(run_date: str) -> str:
    """Trained models lie beside the day's stand-in export."""
    return f"trained_{D.compact(run_date)}"


# -- training -------------------------------------------------------------------------------

def train_deepfm(spark: SparkSession, root: str, run_date: str | None = None, cfg: DF.TrainConfig | None = None,
                 model_dir: str | None = None) -> DataFrame:
    """Trains the day's model on tr rows, validating on va rows; saves the weights and returns
    (imp_id, label, prob) for every va row."""
    run_date = _day(spark, root, run_date)
    cfg = cfg or DF.TrainConfig()
    enc, V, Fn = _encoded(spark, root, run_date)
    spec = load_field_spec(spark, root)
    tr, va = enc.where(F.col("split") == "tr"), enc.where(F.col("split") == "va")
    model_dir = model_dir or f"{S.scratch_root(spark, CHECKPOINT_TABLE)}/{D.compact(run_date)}"
    result = DF.train(spark, tr, V, Fn, cfg, valid_rows=va, model_dir=model_dir, resume=False)
    store_model(model_table(spark, root), params_table(spark, result.params), [f.code for f in spec.active],
                trained_version(run_date))
    return DF.predictions(va, result.params, keep=(KEY, "label"))


def resume_training(spark: SparkSession, root: str, run_date: str | None = None, clear: bool = False,
                    cfg: DF.TrainConfig | None = None, model_dir: str | None = None) -> DataFrame:
    """Continues the day's training from its newest dated checkpoint (or afresh with clear=True)
    and returns the finished model's va predictions.

    Without a model_dir this run makes its own: it trains one round, stops, and
    resumes from that checkpoint, which is how an interrupted daily run behaves.
    """
    run_date = _day(spark, root, run_date)
    cfg = cfg or DF.TrainConfig()
    enc, V, Fn = _encoded(spark, root, run_date)
    tr, va = enc.where(F.col("split") == "tr"), enc.where(F.col("split") == "va")
    if model_dir is None:
        model_dir = f"{S.scratch_root(spark, CHECKPOINT_TABLE)}/{D.compact(run_date)}"
        DF.train(spark, tr, V, Fn, cfg, valid_rows=None, model_dir=model_dir, resume=False, stop_after=1)
    result = DF.train(spark, tr, V, Fn, cfg, valid_rows=va, model_dir=model_dir, resume=not clear)
    store_model(model_table(spark, root), params_table(spark, result.params),
                [f.code for f in load_field_spec(spark, root).active], trained_version(run_date))
    return DF.predictions(va, result.params, keep=(KEY, "label"))


# Coordinate search: stages in order, candidates in order.
SEARCH_STAGES = [
    ("batch_size", [256, 512, 1024, 2560, 5120, 10240, 20480, 50000]),
    ("learning_rate", [0.001, 0.01, 0.1, 0.0005, 0.0015, 0.002, 0.0004, 0.0006]),
    ("optimizer", ["Adam", "Adagrad", "Momentum", "ftrl"]),
    ("deep_layers", ["400,400,400", "100,100,100", "200,200,200", "64,128,256", "128,256,512", "256,128,64",
                     "512,256,128", "64,512,64", "512,64,512"]),
    ("dropout", ["0.5,0.5,0.5", "0.4,0.4,0.4", "0.3,0.3,0.3", "0.2,0.2,0.2", "0.66,0.77,0.88", "0.9,0.9,0.9"]),
]
SEARCH_START = {"batch_size": "1024", "learning_rate": "0.001", "optimizer": "Adam",
                "deep_layers": "400,400,400", "dropout": "0.5,0.5,0.5", "num_epochs": "2"}


JOURNAL_SCHEMA = "trial int, stage int, param string, value string, params map<string,string>, auc double, run int"
LEDGER_SCHEMA = JOURNAL_SCHEMA.replace("run int", "chosen boolean, run int")


def _config(params: dict[str, str], seed: int) -> DF.TrainConfig:
    layers = tuple(int(x) for x in params["deep_layers"].split(","))
    keep = tuple(float(x) for x in params["dropout"].split(","))
    return DF.TrainConfig(layers=layers, keep=keep, optimizer=params["optimizer"],
                          learning_rate=float(params["learning_rate"]), batch_size=int(params["batch_size"]),
                          epochs=int(params["num_epochs"]), seed=seed)


def coordinate_search_frame(spark: SparkSession, tr: DataFrame, va: DataFrame, V: int, Fn: int, journal: SnapshotTable,
                            seed: int = 42, stages=SEARCH_STAGES, parallelism: int = 4,
                            stop_after: int | None = None) -> DataFrame:
    """Tunes one parameter at a time by best validation AUC, carrying each stage's winner forward.

    Every trial is saved in `journal` as soon as it ends, as a part of its own.
    A search that starts with trials in its journal takes them as they are and
    trains only the missing ones. `stop_after` ends it once so many are saved.

    The candidates of a stage do not depend on each other, so up to `parallelism`
    of them are fitted at once as concurrent Spark jobs; each trial is seeded, so
    the ledger does not depend on the order in which trials finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    saved = {r["trial"]: r for r in journal.read().collect()} if journal.parts() else {}
    run = 1 + max((r["run"] for r in saved.values()), default=0)
    last = min(stop_after or sum(len(c) for _, c in stages), sum(len(c) for _, c in stages))
    current, trial, prepared, ledger = dict(SEARCH_START), 0, None, []
    try:
        for stage, (name, candidates) in enumerate(stages, start=1):
            trials = [(trial + i, str(c), dict(current, **{name: str(c)})) for i, c in enumerate(candidates, start=1)]
            trial += len(trials)
            missing = [t for t in trials if t[0] not in saved and t[0] <= last]
            if missing and prepared is None:
                # Training rows are read, labelled and sharded once for all trials.
                prepared = DF.prepare_rows(spark, tr, _config(current, seed), side_by_side=parallelism)
                va = va.persist()

            def fit(t):
                auc = DF.train(spark, tr, V, Fn, _config(t[2], seed), valid_rows=va, prepared=prepared).best_auc
                row = spark.createDataFrame([(t[0], stage, name, t[1], t[2], auc, run)], JOURNAL_SCHEMA)
                journal.change({f"{t[0]:04}": row})
                return t[0], row.first()

            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                saved |= dict(pool.map(fit, missing))
            done = [saved[t[0]] for t in trials if t[0] in saved]
            if len(done) < len(trials):
                ledger += [(*r[:6], None, r["run"]) for r in done]
                break
            winner = max(done, key=lambda r: (r["auc"] is not None, r["auc"] or 0.0, -r["trial"]))
            current[name] = winner["value"]
            ledger += [(*r[:6], r["trial"] == winner["trial"], r["run"]) for r in done]
    finally:
        if prepared is not None:
            prepared[0].unpersist()
            va.unpersist()
    log.info("best parameters so far: %s", current)
    return spark.createDataFrame(ledger, LEDGER_SCHEMA)


def _search(spark: SparkSession, root: str, run_date: str | None, journal: SnapshotTable, stop_after: int | None = None) -> DataFrame:
    enc, V, Fn = _encoded(spark, root, _day(spark, root, run_date))
    tr, va = enc.where(F.col("split") == "tr"), enc.where(F.col("split") == "va")
    return coordinate_search_frame(spark, tr, va, V, Fn, journal, stop_after=stop_after)


def coordinate_search(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Ledger of all 35 search trials on day D; the chosen rows form the best parameter set."""
    journal = SnapshotTable(spark, S.scratch_root(spark, "search_ledger"))
    return _search(spark, root, run_date, journal).drop("run")


def resume_search(spark: SparkSession, root: str, run_date: str | None = None, stop_after: int = 12,
                  store: str | None = None) -> DataFrame:
    """The ledger of a search that stops after some trials and is continued from what it saved.

    `store` is the folder of the saved trials. Given one from an earlier, interrupted
    search, this goes on from there; given a finished one, it trains nothing.
    """
    journal = SnapshotTable(spark, store or S.scratch_root(spark, "search_ledger"))
    if not journal.parts():
        _search(spark, root, run_date, journal, stop_after)
    return _search(spark, root, run_date, journal)


def training_batches(spark: SparkSession, root: str, run_date: str | None = None, batch_size: int = 1024,
                     epochs: int = 2, seed: int = 42) -> DataFrame:
    """Epoch, batch and slot of every tr row of day D for distributed training."""
    run_date = _day(spark, root, run_date)
    enc_root = S.output_root(spark, EN.ENCODED_TABLE)
    EN.encoded_day(spark, root, run_date, enc_root)
    tr = spark.read.parquet(S.partition_path(enc_root, "pt", D.compact(run_date)) + "/split=tr").withColumn(
        "_file", F.input_file_name()).withColumn("_order", F.monotonically_increasing_id())
    return DF.assign_batches(tr, "_file", "_order", batch_size, epochs, seed, keep=(KEY,))


def daily_training(spark: SparkSession, root: str, run_date: str | None = None,
                   cfg: DF.TrainConfig | None = None) -> DataFrame:
    """The daily chain: vocabulary, encode, size, train, evaluate, export, then publish.

    Stops at the first failing step and raises, naming the step, so a scheduler
    sees the failure. Returns one row per step.
    """
    run_date = _day(spark, root, run_date)
    cfg = cfg or DF.TrainConfig()
    steps: list[tuple[str, str, float, str]] = []
    state: dict = {}
    spec = load_field_spec(spark, root)

    def vocabulary():
        state["vocab"] = EN.day_vocabulary(spark, root, run_date, spec)
        return f"{state['vocab'].count()} entries"

    def encode():
        state["enc"] = EN.encoded_day(spark, root, run_date, vocab=state["vocab"])
        return f"{state['enc'].count()} rows"

    def size():
        state["V"], state["F"] = state["vocab"].count(), len(spec.active)
        return f"feature_size={state['V']} field_size={state['F']}"

    def train():
        enc = state["enc"]
        state["va"] = enc.where(F.col("split") == "va")
        model_dir = f"{S.scratch_root(spark, CHECKPOINT_TABLE)}/{D.compact(run_date)}"
        state["model"] = DF.train(spark, enc.where(F.col("split") == "tr"), state["V"], state["F"], cfg,
                                  valid_rows=state["va"], model_dir=model_dir, resume=False)
        return f"{len(state['model'].history)} rounds"

    def evaluate():
        p = state["model"].params
        scores = DF.stored(DF.score(state["va"], ["label"], params=p, dtype=np.float32))
        ev = DF.evaluate(scores, N.penalty(p, cfg.reg, cfg.reg_type), cfg.loss_type).collect()[0]
        return f"rows={ev['rows']} loss={ev['loss']} auc={ev['auc']}"

    def export():
        store_model(model_table(spark, root), params_table(spark, state["model"].params), [f.code for f in spec.active],
                    trained_version(run_date))
        return "exported"

    def publish():
        # The 'last' vocabulary is published only after its model exported successfully.
        docs = EN.serving_documents(state["vocab"], spec, run_date, EN.DEFAULT_MODEL_KEY)
        EN.upsert_documents(docs, SnapshotTable(spark, table_root(spark, EN.DOC_TABLE, root)))
        return "published"

    for name, fn in [("vocabulary", vocabulary), ("encode", encode), ("size", size), ("train", train),
                     ("evaluate", evaluate), ("export", export), ("publish", publish)]:
        t0 = time.time()
        try:
            detail = fn()
            steps.append((name, "ok", time.time() - t0, detail))
        except Exception as exc:
            raise RuntimeError(f"daily training stopped at step {name!r}, after {[s[0] for s in steps]}") from exc
    return spark.createDataFrame(steps, "step string, status string, seconds double, detail string")


def train_fm(spark: SparkSession, root: str, run_date: str | None = None, model_key: str = "fm_ctr",
             out_root: str | None = None) -> DataFrame:
    """Trains a plain FM on the day's exported training text and scores its test text.

    Lines are validated and one-hot encoded with the day's vocabulary as in
    encode_sample_files; the model is saved under its key and date.
    """
    from ctrflow.models import fm as FM
    from ctrflow.sources import sample_text as ST

    spec = load_field_spec(spark, root)
    columns = read_table(spark, root, "sample_train").columns
    lines = read_table(spark, root, "sample_tsv").select("path", "line")
    parsed = ST.parse_lines(lines, columns).withColumn("_split", ST.path_split()).withColumn("_day", ST.path_day())
    valid = parsed.where(F.col("reason").isNull() & (F.col("_split") != ""))
    if run_date is None:
        newest = valid.agg(F.max("_day")).collect()[0][0]
        if not newest:
            raise ValueError("no valid sample lines")
        run_date = newest
    valid = valid.where(F.col("_day") == D.dashed(run_date))
    vocab = EN.day_vocabulary(spark, root, run_date, spec)
    offsets = [r[1] for r in sorted(vocab.groupBy("list_pos").agg(F.min("feature_id")).collect())]
    enc = EN.encode_rows(valid, vocab, spec.active, keep=("path", "_split"))
    out_root = out_root or S.output_root(spark, "fm_models")
    enc_path = S.partition_path(f"{out_root}/encoded", "pt", D.compact(run_date))
    enc.write.mode("overwrite").parquet(enc_path)
    enc = spark.read.parquet(enc_path)
    model = FM.train_fm(enc.where(F.col("_split") == "train"), offsets)
    model.write().overwrite().save(f"{out_root}/{model_key}/{D.compact(run_date)}")
    return FM.score_fm(model, enc.where(F.col("_split") == "test"), offsets, keep=["path", "label"])
