"""Reference SQL (DuckDB dialect) for picture, scoring, evaluation and run-log jobs.

Lists are 1-based in DuckDB, so index maps add 1 where the jobs use 0-based
positions. A draw is the first eight hex digits of an MD5, read as a number.
"""

_VALID = """label IS NOT NULL AND label BETWEEN 0 AND 9 AND height = 32 AND width = 32 AND channels = 3
  AND len(pixels) = 3072 AND len(list_filter(pixels, lambda v: v IS NULL OR v < 0 OR v > 255)) = 0"""

_DRAW = "CAST(('0x' || substr(md5({s}), 1, 8)) AS BIGINT)"

# Per-channel means and standard deviations of the normalisation.
_MEANS = "[0.4914, 0.4822, 0.4465]"
_STDS = "[0.2023, 0.1994, 0.2010]"

LABELLED_SCAN_SQL = f"SELECT id, split, label, pixels FROM images WHERE split = 'train' AND {_VALID}"

LABEL_COUNTS_SQL = f"""
WITH v AS (SELECT split, label, count(*) AS n FROM images WHERE {_VALID} GROUP BY split, label),
g AS (SELECT s.split, c.label, c.name FROM (SELECT DISTINCT label, name FROM classes) c,
      (SELECT unnest(['train', 'test']) AS split) s)
SELECT g.split, g.label, g.name, CAST(coalesce(v.n, 0) AS BIGINT) AS n FROM g LEFT JOIN v USING (split, label)
"""

RANDOM_FLIP_SQL = f"""
WITH t AS (SELECT id, pixels, {_DRAW.format(s="'123:0:flip:' || CAST(id AS VARCHAR)")} % 2 = 1 AS flipped
           FROM images WHERE split = 'train' AND {_VALID})
SELECT id, flipped,
       CASE WHEN flipped THEN list_transform(range(3072),
            lambda i: pixels[((i // 96) * 32 + (31 - (i // 3) % 32)) * 3 + i % 3 + 1]) ELSE pixels END AS pixels
FROM t
"""

RANDOM_CROP_SQL = f"""
WITH t AS (SELECT id, pixels,
                  CAST({_DRAW.format(s="'123:0:crop_row:' || CAST(id AS VARCHAR)")} % 9 AS INTEGER) AS dy,
                  CAST({_DRAW.format(s="'123:0:crop_col:' || CAST(id AS VARCHAR)")} % 9 AS INTEGER) AS dx
           FROM images WHERE split = 'train' AND {_VALID})
SELECT id, dy, dx, list_transform(range(3072), lambda i:
         CASE WHEN i // 96 + dy - 4 BETWEEN 0 AND 31 AND (i // 3) % 32 + dx - 4 BETWEEN 0 AND 31
              THEN pixels[((i // 96 + dy - 4) * 32 + (i // 3) % 32 + dx - 4) * 3 + i % 3 + 1] ELSE 0 END) AS pixels
FROM t
"""

TO_TENSOR_SQL = f"""
SELECT id, split, label, list_transform(range(3072), lambda j: pixels[(j % 1024) * 3 + j // 1024 + 1] / 255.0) AS tensor
FROM images WHERE {_VALID}
"""

NORMALIZE_CHANNELS_SQL = f"""
SELECT id, split, label,
       list_transform(range(3072), lambda j: (pixels[(j % 1024) * 3 + j // 1024 + 1] / 255.0
                                       - {_MEANS}[j // 1024 + 1]) / {_STDS}[j // 1024 + 1]) AS tensor
FROM images WHERE {_VALID}
"""

PREPARE_IMAGES_SQL = f"""
WITH t AS (SELECT id, split, label, pixels,
                  CASE WHEN split = 'train' THEN CAST({_DRAW.format(s="'123:0:crop_row:' || CAST(id AS VARCHAR)")} % 9 AS INTEGER) ELSE 4 END AS dy,
                  CASE WHEN split = 'train' THEN CAST({_DRAW.format(s="'123:0:crop_col:' || CAST(id AS VARCHAR)")} % 9 AS INTEGER) ELSE 4 END AS dx,
                  split = 'train' AND {_DRAW.format(s="'123:0:flip:' || CAST(id AS VARCHAR)")} % 2 = 1 AS flipped
           FROM images WHERE {_VALID})
SELECT id, split, label, list_transform(range(3072), lambda j:
         (CASE WHEN (j % 1024) // 32 + dy - 4 BETWEEN 0 AND 31
                    AND (CASE WHEN flipped THEN 31 - j % 32 ELSE j % 32 END) + dx - 4 BETWEEN 0 AND 31
               THEN pixels[(((j % 1024) // 32 + dy - 4) * 32 + (CASE WHEN flipped THEN 31 - j % 32 ELSE j % 32 END)
                            + dx - 4) * 3 + j // 1024 + 1] ELSE 0 END / 255.0
          - {_MEANS}[j // 1024 + 1]) / {_STDS}[j // 1024 + 1]) AS tensor
FROM t
"""

_USABLE = """label IS NOT NULL AND len(features) = 512
  AND len(list_filter(features, lambda v: isnan(v))) = 0"""

SHUFFLED_BATCHES_SQL = f"""
WITH r AS (SELECT id FROM image_features WHERE split = 'train' AND {_USABLE}),
e AS (SELECT unnest(range(50)) AS epoch),
k AS (SELECT epoch, id,
             {_DRAW.format(s="'123:' || CAST(epoch AS VARCHAR) || ':shuffle:' || CAST(id AS VARCHAR)")} AS h
      FROM r, e),
p AS (SELECT epoch, id, row_number() OVER (PARTITION BY epoch ORDER BY h, id) - 1 AS pos FROM k)
SELECT CAST(epoch AS INTEGER) AS epoch, id, CAST(pos // 128 AS INTEGER) AS batch_id,
       CAST(pos % 128 AS INTEGER) AS pos_in_batch FROM p
"""

ORDERED_BATCHES_SQL = f"""
WITH p AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos FROM image_features
           WHERE split = 'test' AND {_USABLE})
SELECT id, CAST(pos // 100 AS INTEGER) AS batch_id, CAST(pos % 100 AS INTEGER) AS pos_in_batch FROM p
"""

# Logits of the one-layer saved model `ckpt-linear-a` for every full-width feature row.
LOGITS = """
w AS (SELECT DISTINCT ON (out_idx) out_idx, weights, bias FROM head_checkpoint
      WHERE run_id = 'ckpt-linear-a' AND layer = 0),
f AS (SELECT id, split, label, CAST(features AS DOUBLE[]) AS x FROM image_features WHERE len(features) = 512),
s AS (SELECT f.id, any_value(f.split) AS split, any_value(f.label) AS label,
             list(list_inner_product(f.x, w.weights) + w.bias ORDER BY w.out_idx) AS logits
      FROM f, w GROUP BY f.id),
p AS (SELECT *, CASE WHEN len(list_filter(logits, lambda v: isnan(v))) = 0
                     THEN CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS prediction FROM s)
"""

SCORE_LOGITS_SQL = f"WITH {LOGITS} SELECT id, split, label, logits FROM s"

PREDICT_CLASS_SQL = f"WITH {LOGITS} SELECT id, split, label, prediction FROM p"

CROSS_ENTROPY_SQL = f"""
WITH {LOGITS}
SELECT id, split, label,
       list_max(logits) + ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits)))))
       - logits[label + 1] AS loss
FROM s WHERE label IS NOT NULL AND len(list_filter(logits, lambda v: isnan(v))) = 0
"""

ACCURACY_SQL = f"""
WITH {LOGITS},
a AS (SELECT count(*) FILTER (WHERE prediction = label) AS correct, count(*) AS total FROM p
      WHERE split = 'test' AND label IS NOT NULL)
SELECT 'ckpt-linear-a' AS checkpoint, 'test' AS split, correct, total,
       CASE WHEN total > 0 THEN 100.0 * correct / total END AS accuracy_pct FROM a
"""

EXAMPLE_PREDICTIONS_SQL = f"""
WITH {LOGITS},
t AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos FROM image_features WHERE split = 'test' AND {_USABLE})
SELECT CAST(t.pos // 100 AS INTEGER) AS batch_id, t.id, p.label, p.prediction,
       'Pred: ' || coalesce(CAST(p.prediction AS VARCHAR), 'NULL') || ' Truth: ' || coalesce(CAST(p.label AS VARCHAR), 'NULL') AS caption
FROM t JOIN p USING (id) WHERE t.pos % 100 = 0 AND t.pos // 100 < 10
"""

_TEST_PREDS = "SELECT label, prediction FROM p WHERE split = 'test' AND label IS NOT NULL AND prediction IS NOT NULL"

CONFUSION_COUNTS_SQL = f"""
WITH {LOGITS}, t AS ({_TEST_PREDS}),
c AS (SELECT DISTINCT label, name FROM classes),
n AS (SELECT label, prediction, count(*) AS n FROM t GROUP BY label, prediction)
SELECT a.label, b.label AS prediction, a.name AS label_name, b.name AS prediction_name,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM c a, c b LEFT JOIN n ON n.label = a.label AND n.prediction = b.label
"""

CONFUSION_MATRIX_SQL = f"""
WITH {LOGITS}, t AS ({_TEST_PREDS}),
c AS (SELECT DISTINCT label, name FROM classes)
SELECT c.label, c.name, {', '.join(f'count(t.label) FILTER (WHERE t.prediction = {k}) AS p{k}' for k in range(10))}
FROM c LEFT JOIN t ON t.label = c.label GROUP BY c.label, c.name
"""

PER_CLASS_ACCURACY_SQL = f"""
WITH {LOGITS}, t AS ({_TEST_PREDS}),
c AS (SELECT DISTINCT label, name FROM classes),
a AS (SELECT c.label, c.name,
             (SELECT count(*) FROM t WHERE t.label = c.label) AS total,
             (SELECT count(*) FROM t WHERE t.label = c.label AND t.prediction = c.label) AS correct,
             (SELECT count(*) FROM t WHERE t.prediction = c.label) AS predicted FROM c)
SELECT label, name, total, correct, predicted,
       CASE WHEN total > 0 THEN 100.0 * correct / total END AS recall_pct,
       CASE WHEN predicted > 0 THEN 100.0 * correct / predicted END AS precision_pct FROM a
"""

PARAMETER_HISTOGRAMS_SQL = """
WITH u AS (SELECT DISTINCT ON (run_id, layer, out_idx) run_id, layer, out_idx, weights FROM head_checkpoint),
v AS (SELECT run_id, layer, unnest(weights) AS v FROM u),
r AS (SELECT run_id, layer, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20 AS w FROM v GROUP BY run_id, layer),
b AS (SELECT v.run_id, v.layer, CASE WHEN r.w > 0 THEN least(CAST(floor((v.v - r.lo) / r.w) AS INTEGER), 19) ELSE 0 END AS bin
      FROM v JOIN r USING (run_id, layer)),
n AS (SELECT run_id, layer, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT run_id, layer, lo, w, CAST(unnest(range(20)) AS INTEGER) AS bin FROM r)
SELECT g.run_id, g.layer, g.bin, g.lo + g.bin * g.w AS bin_lo, g.lo + (g.bin + 1) * g.w AS bin_hi,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN n USING (run_id, layer, bin)
"""

# The logged value of each (run, epoch, batch, metric) that arrived last.
LATEST = """
latest AS (SELECT run_id, epoch, batch_idx, metric, arg_max_null(value, logged_at) AS value,
                  arg_max_null(batch_rows, logged_at) AS batch_rows
           FROM run_metrics GROUP BY run_id, epoch, batch_idx, metric)
"""

EPOCH_LOSS_SQL = f"""
WITH {LATEST}
SELECT run_id, epoch, count(*) AS batches, avg(value) AS loss,
       sum(value * batch_rows) / sum(batch_rows) AS weighted_loss
FROM latest WHERE metric = 'train_batch_loss' AND value IS NOT NULL GROUP BY run_id, epoch
"""

PROGRESS_LOG_SQL = f"""
WITH {LATEST}
SELECT l.run_id, l.epoch, l.batch_idx, l.value AS loss, CAST(l.batch_idx AS BIGINT) * l.batch_rows AS rows_seen,
       CAST(c.train_rows AS BIGINT) AS dataset_rows,
       100.0 * l.batch_idx / ceil(c.train_rows / c.train_batch_size) AS pct
FROM latest l JOIN run_configs c USING (run_id)
WHERE l.metric = 'train_batch_loss' AND l.batch_idx % c.log_interval = 0
"""

BEST = f"""
{LATEST},
acc AS (SELECT run_id, epoch, value AS test_accuracy,
               CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END AS usable
        FROM latest WHERE metric = 'test_accuracy'),
bar AS (SELECT *, greatest(0.0, coalesce(max(usable) OVER (PARTITION BY run_id ORDER BY epoch
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)) AS b FROM acc),
imp AS (SELECT run_id, epoch, test_accuracy, coalesce(usable > b, false) AS improved FROM bar),
best AS (SELECT *, coalesce(epoch = max(CASE WHEN improved THEN epoch END) OVER (PARTITION BY run_id), false) AS is_best
         FROM imp)
"""

BEST_EPOCH_SQL = f"WITH {BEST} SELECT run_id, epoch, test_accuracy, improved, is_best FROM best"

RUN_SUMMARY_SQL = f"""
WITH {BEST},
pr AS (SELECT run_id, count(*) AS epochs_logged, max(epoch) AS last_epoch, arg_max(test_accuracy, epoch) AS last_accuracy,
              max(CASE WHEN is_best THEN epoch END) AS best_epoch,
              max(CASE WHEN is_best THEN test_accuracy END) AS best_accuracy FROM best GROUP BY run_id),
dv AS (SELECT run_id, bool_or(isnan(value)) AS diverged FROM latest WHERE metric = 'train_batch_loss' GROUP BY run_id)
SELECT c.run_id, lower(c.optimizer) AS optimizer, c.full_finetune, CAST(coalesce(pr.epochs_logged, 0) AS BIGINT) AS epochs_logged,
       CAST(pr.last_epoch AS INTEGER) AS last_epoch, pr.last_accuracy, CAST(pr.best_epoch AS INTEGER) AS best_epoch,
       pr.best_accuracy, coalesce(dv.diverged, false) AS diverged
FROM run_configs c LEFT JOIN pr USING (run_id) LEFT JOIN dv USING (run_id)
"""

RUN_HISTORY_BUILD_SQL = f"""
WITH {LATEST},
e AS (SELECT run_id, epoch,
             avg(value) FILTER (WHERE metric = 'train_batch_loss') AS train_loss,
             any_value(value) FILTER (WHERE metric = 'test_loss') AS test_loss,
             any_value(value) FILTER (WHERE metric = 'test_accuracy') AS test_accuracy
      FROM latest GROUP BY run_id, epoch)
SELECT e.run_id, CAST(e.epoch AS INTEGER) AS epoch, lower(c.optimizer) AS optimizer, c.learning_rate, c.momentum,
       c.full_finetune, e.train_loss, e.test_loss, e.test_accuracy
FROM e JOIN run_configs c USING (run_id)
"""

LABEL_NAMES_SQL = f"""
WITH {LOGITS}, c AS (SELECT DISTINCT ON (label) label, name FROM classes)
SELECT p.id, p.split, p.label, p.prediction, a.name AS label_name, b.name AS prediction_name
FROM p LEFT JOIN c a ON a.label = p.label LEFT JOIN c b ON b.label = p.prediction
"""
