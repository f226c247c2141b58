"""Tests for image decoding and classification. The corrupt images are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from spindlewatch.models.backbone import (
    load_onnx_backbone,
    build_patch_backbone,
    read_patch_layer,
)
from spindlewatch.models.classifier import Classifier, Layer
from spindlewatch.models.finetune import TrainingSchedule
from spindlewatch.plans import pictures
from spindlewatch.queries import pictures as queries
from spindlewatch.sources.files import FolderFiles
from spindlewatch.sources.pictures import DECODER_FUNCTION, read_pictures, scan_pictures
from tests.support.encoders import jpeg, mean_colour_network, png, write_tree
from tests.support.frames import (
    make_file_table,
    get_executed_plan,
    collect_rows,
    read_stored_rows,
)

RGBA = np.random.default_rng(0).integers(0, 256, (37, 200, 4), dtype=np.uint8)
SHORT_SCHEDULE = TrainingSchedule(epochs=2, side=32, batch_size=4, n_shards=2)
COLOURS = {"red": (200, 30, 30), "green": (30, 200, 30), "deep blue": (30, 30, 200)}


def resize_nearest(pixels):
    height, width, _ = pixels.shape
    return pixels[np.arange(128) * height // 128][:, np.arange(128) * width // 128]


def decode_pictures(spark, contents):
    files = make_file_table(
        spark, {f"d/train/c/{name}.png": data for name, data in contents.items()}
    )
    return {
        row.path[10:-4]: row.pixels
        and np.frombuffer(row.pixels, np.uint8).reshape(128, 128, 3)
        for row in read_pictures(files).collect()
    }


def colour_patches():
    return {
        f"set/{split}/{name}/{shade}.png": png(
            np.full((5, 5, 3), colour, np.uint8) + shade
        )
        for name, colour in COLOURS.items()
        for split, shades in (("train", (0, 10, 20, 30)), ("test", (5, 25)))
        for shade in shades
    }


@pytest.fixture
def mean_colour(spark, tmp_path):
    (tmp_path / "mean.onnx").write_bytes(mean_colour_network())
    return load_onnx_backbone(spark, str(tmp_path / "mean.onnx"))


def test_decoding_preserves_pixel_values_across_png_formats(spark):
    palette = RGBA.reshape(-1, 4)[:256, :3].copy()
    grey = RGBA[..., :1]
    cases = {
        "rgb": (png(RGBA[..., :3]), RGBA[..., :3]),
        "alpha": (png(RGBA), RGBA[..., :3]),
        "grey": (png(grey), grey.repeat(3, axis=2)),
        "grey alpha": (png(RGBA[..., :2]), grey.repeat(3, axis=2)),
        "palette": (png(grey, palette), palette[grey[..., 0]]),
        "deep": (png(RGBA.astype(np.uint16) * 257), RGBA[..., :3]),
        "interlaced": (png(RGBA, interlaced=True), RGBA[..., :3]),
        "one bit": (png(grey > 99), 255 * (grey > 99).repeat(3, axis=2)),
        "dot": (png(RGBA[:1, :1]), RGBA[:1, :1, :3]),
    }
    decoded = decode_pictures(
        spark, {name: content for name, (content, _) in cases.items()}
    )
    for name, (_, pixels) in cases.items():
        assert np.array_equal(decoded[name], resize_nearest(pixels)), name


@pytest.mark.parametrize("shape", [(16384, 16385, 1), (16000, 16000, 4)])
def test_decodes_heap_sized_image_exactly(spark, shape):
    height, width, channels = shape
    ramp = (np.arange((height + width) * channels) % 251).astype(np.uint8)
    image = np.lib.stride_tricks.as_strided(ramp, shape, (channels, channels, 1))
    decoded = decode_pictures(spark, {"huge": png(image)})["huge"]
    assert (decoded == resize_nearest(image)[..., :3]).all()


def test_detects_format_from_content_and_rejects_corrupt_images(spark):
    ramp = (
        np.arange(60, 180, dtype=np.uint8)
        .reshape(1, -1, 1)
        .repeat(40, axis=0)
        .repeat(3, axis=2)
    )
    jpeg_bytes = jpeg(spark, RGBA[..., :3])
    png_bytes = png(RGBA)
    corrupt_files = {
        "unopened": None,
        "empty": b"",
        "junk": b"GIF89a" * 20,
        "cut jpeg": jpeg_bytes[: len(jpeg_bytes) // 2],
        "hollow jpeg": jpeg_bytes[: len(jpeg_bytes) // 2] + jpeg_bytes[-2:],
        "jpeg start only": jpeg_bytes[:30],
        "cut png": png_bytes[:-12],
        "altered png": png_bytes[:100] + bytes(4) + png_bytes[104:],
    }
    decoded = decode_pictures(spark, {"whole": jpeg(spark, ramp), **corrupt_files})
    assert np.abs(decoded.pop("whole").astype(int) - resize_nearest(ramp)).max() <= 3
    assert decoded == dict.fromkeys(corrupt_files)


def test_derives_split_and_class_from_path(spark):
    paths = [
        "d/test/é 1/a.JPEG",
        "d/val/c/a.png",
        "d/test/a.png",
        "a.jpg",
        "d/test/c/x/a.png",
    ]
    contents = dict.fromkeys([*paths, "d/test/c/a.txt"], png(RGBA)) | {
        "d/train/c/b.png": b""
    }
    files = make_file_table(spark, contents)
    assert {row[0]: row[1:] for row in scan_pictures(files).collect()} == {
        paths[0]: ("test", "é 1", "ok", 200, 37),
        "d/train/c/b.png": ("train", "c", "unreadable", None, None),
        **dict.fromkeys(paths[1:], (None, None, "misplaced", None, None)),
    }
    counts = pictures.class_counts(files, min_train=0, min_test=1).collect()
    assert sorted(counts) == [("c", 0, 0, 1, False), ("é 1", 0, 1, 0, True)]


def test_frozen_features_are_mean_patch_activations(spark, tables):
    units = sorted(
        read_stored_rows(tables, "backbone_weights"),
        key=lambda unit: unit["unit_index"],
    )
    bias, weights = (
        np.array([unit[name] for unit in units]) for name in ("bias", "weights")
    )
    features_df = queries.image_frozen_features(spark, tables)
    assert get_executed_plan(features_df).count(DECODER_FUNCTION) == 1
    vectors = {row.path: row.features for row in features_df.collect()}
    resized = queries.image_resize(spark, tables).collect()
    counts = queries.image_class_counts(spark, tables).collect()
    n_usable = queries.image_folder_scan(spark, tables).where("status = 'ok'").count()
    assert (
        len(vectors)
        == len(resized)
        == n_usable
        == sum(c.n_train + c.n_test for c in counts)
    )
    for row in resized:
        image = np.frombuffer(row.pixels, np.uint8).reshape(128, 128, 3) / 255
        patches = [
            tile.ravel() for band in np.vsplit(image, 8) for tile in np.hsplit(band, 8)
        ]
        activations = [np.maximum(0, bias + weights @ patch) for patch in patches]
        assert vectors[row.path] == pytest.approx(np.mean(activations, axis=0))


@pytest.mark.parametrize("input_shape", [(), (1, 3, 128, 128)])
def test_onnx_backbone_supports_dynamic_and_fixed_batch_sizes(
    spark, tmp_path, input_shape
):
    (tmp_path / "mean.onnx").write_bytes(mean_colour_network(input_shape))
    backbone = load_onnx_backbone(spark, str(tmp_path / "mean.onnx"))
    colours = {
        f"d/train/c/{i}.png": np.array([i, 255 - i, 7], np.uint8) for i in range(150)
    }
    files = make_file_table(
        spark, {path: png(rgb.reshape(1, 1, 3)) for path, rgb in colours.items()}
    )
    vectors = dict(
        pictures.extract_frozen_features(files, backbone)
        .select("path", "features")
        .collect()
    )
    for path, rgb in colours.items():
        assert vectors[path] == pytest.approx(rgb / 255, abs=1e-3)


def test_training_from_folder_writes_all_outputs(spark, tmp_path, mean_colour):
    edge_cases = {
        "set/test/unseen/1.png": png(RGBA),
        "set/train/red/bad.png": b"",
        "stray.png": png(RGBA),
    }
    files = FolderFiles.scan(
        spark, write_tree(tmp_path / "photos", colour_patches() | edge_cases)
    )
    rows = pictures.train_classifier(
        files, mean_colour, str(tmp_path / "out"), SHORT_SCHEDULE
    ).collect()
    assert [
        row.class_name for row in rows if row.predicted_class != row.class_name
    ] == ["unseen"]
    assert all(sorted(row.top_classes) == sorted(COLOURS) for row in rows)

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "out" / name))

    assert read_output("accuracy").first()[1:] == (7, 6 / 7, 6 / 7)
    assert read_output("confusion_matrix").count() == 16
    assert {row.status for row in read_output("set_aside").collect()} == {
        "unreadable",
        "misplaced",
    }
    assert Classifier.load(spark, str(tmp_path / "out" / "model")).classes == sorted(
        COLOURS
    )


@pytest.mark.parametrize(
    ("trained", "guesses"), [("red", [["red"]] * 6), ("nothing", [])]
)
def test_training_with_one_or_zero_classes(
    spark, tmp_path, mean_colour, trained, guesses
):
    files = make_file_table(spark, colour_patches()).where(
        col("path").rlike(f"test|{trained}")
    )
    rows = pictures.train_classifier(
        files, mean_colour, str(tmp_path / "out"), SHORT_SCHEDULE
    ).collect()
    assert [row.top_classes for row in rows] == guesses


@pytest.mark.parametrize("tuned", [False, True])
def test_model_is_independent_of_test_images_and_row_order(spark, tmp_path, tuned):
    pretrained = Layer(np.random.default_rng(1).normal(0, 0.05, (6, 768)), np.ones(6))
    backbone = pretrained if tuned else build_patch_backbone(spark, pretrained)
    images = colour_patches()
    altered = {
        path: png(RGBA) if "test" in path else images[path] for path in reversed(images)
    }
    for name, contents in (("one", images), ("other", altered)):
        pictures.train_classifier(
            make_file_table(spark, contents),
            backbone,
            f"{tmp_path}/{name}",
            SHORT_SCHEDULE,
        )
    first, second = (
        Classifier.load(spark, f"{tmp_path}/{name}/model") for name in ("one", "other")
    )
    assert first.layer.weights == pytest.approx(second.layer.weights)
    if tuned:
        backbone_dfs = (
            spark.read.parquet(f"{tmp_path}/{name}/backbone")
            for name in ("one", "other")
        )
        first, second = (
            read_patch_layer(df).weights - pretrained.weights for df in backbone_dfs
        )
        assert first == pytest.approx(second) and 0 < np.abs(first).max() < 0.01


def assert_accurate(rows):
    assert all(len(set(row.top_classes)) == 5 for row in rows)
    assert all(row.predicted_class == row.top_classes[0] for row in rows)
    assert np.mean([row.predicted_class == row.class_name for row in rows]) >= 0.9
    assert np.mean([row.class_name in row.top_classes for row in rows]) >= 0.9


def test_held_out_accuracy_on_sample_images(spark, large_tables):
    assert_accurate(queries.image_classifier_job(spark, large_tables).collect())


def test_fine_tuning_changes_features_and_maintains_accuracy(spark, large_tables):
    rows = queries.image_network_fine_tuning(spark, large_tables).collect()
    assert_accurate(rows)
    frozen = dict(
        queries.image_frozen_features(spark, large_tables)["path", "features"].collect()
    )
    max_deltas = [
        np.abs(np.subtract(row.features, frozen[row.path])).max() for row in rows
    ]
    assert np.quantile(max_deltas, 0.1) > 0.001


def test_short_cli_run_reports_per_class_metrics(spark, large_tables):
    metrics = queries.classify_entry_point(spark, large_tables).toPandas()
    class_counts = queries.image_class_counts(spark, large_tables).toPandas()
    assert (
        metrics[["n_train", "n_test"]]
        .sum()
        .equals(class_counts[["n_train", "n_test"]].sum())
    )
    assert (metrics.top1_hits <= metrics.top5_hits).all() and (
        metrics.top5_hits <= metrics.n_test
    ).all()
    assert metrics.top1_hits.sum() >= 0.9 * metrics.n_test.sum()
    assert not metrics.top5_hits[metrics.n_train == 0].any()


def test_trains_separate_model_per_dataset(spark, tables, tmp_path):
    images = colour_patches() | {
        "untrained/test/red/1.png": png(RGBA),
        "flat/1.png": png(RGBA),
    }
    images["untrained/test/photo/1.png"] = jpeg(spark, RGBA[..., :3])
    make_file_table(spark, images).rows.write.parquet(f"{tmp_path}/image_files.parquet")
    (tmp_path / "backbone_weights.parquet").symlink_to(
        f"{tables}/backbone_weights.parquet"
    )
    metrics = {
        row[:2]: row
        for row in queries.classify_entry_point(spark, str(tmp_path)).collect()
    }

    layer = read_patch_layer(spark.read.parquet(f"{tables}/backbone_weights.parquet"))
    image = RGBA[np.arange(96) * 37 // 96][:, np.arange(96) * 200 // 96, :3] / 255
    patches = [
        tile.ravel() for band in np.vsplit(image, 6) for tile in np.hsplit(band, 6)
    ]
    mean_feature = np.maximum(patches @ layer.weights.T + layer.intercepts, 0).mean()
    assert metrics.pop(("untrained", "red"))[2:] == (
        0,
        1,
        pytest.approx(mean_feature),
        0,
        0,
    )
    assert metrics.pop(("untrained", "photo"))[2:] == (0, 1, None, 0, 0)
    assert {key: row.top1_hits for key, row in metrics.items()} == {
        ("set", c): 2 for c in COLOURS
    }


def test_classifier_head_converges_near_minimum_loss(spark, tables):
    examples = read_stored_rows(tables, "embeddings")
    vectors = np.array([[*row["embedding"], 1] for row in examples])
    labels, targets, class_counts = np.unique(
        [row["label"] for row in examples], return_inverse=True, return_counts=True
    )
    one_hot = np.eye(len(labels))[targets]
    l2_mask = np.append(np.ones(64), 0)

    def compute_loss_and_gradient(weights):
        exp_logits = np.exp(vectors @ weights.T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        loss = (
            -np.log(probs[one_hot == 1]).mean() + 0.0005 * (l2_mask * weights**2).sum()
        )
        return (
            loss,
            (probs - one_hot).T @ vectors / len(vectors) + 0.001 * l2_mask * weights,
        )

    reference_weights = np.zeros((len(labels), 65))
    for _ in range(5000):
        min_loss, gradient = compute_loss_and_gradient(reference_weights)
        reference_weights -= 3 * gradient

    rows = collect_rows(
        queries.classifier_head_training(spark, tables).orderBy("label")
    )
    assert [(row["label"], row["n_rows"]) for row in rows] == list(
        zip(labels, class_counts)
    )
    actual_loss, _ = compute_loss_and_gradient(
        np.array([[*r["weights"], r["intercept"]] for r in rows])
    )
    assert rows[0]["objective"] == pytest.approx(actual_loss, abs=1e-9)
    assert actual_loss - min_loss <= 0.02 * (np.log(len(labels)) - min_loss)
