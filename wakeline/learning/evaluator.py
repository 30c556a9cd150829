"""Macro-F1 evaluator for MLlib tuning, since the built-in ``f1`` weights classes by support."""

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.gear import N_CLASSES
from wakeline.operators.metrics import f1_scores


class MacroF1Evaluator(Evaluator, HasLabelCol, HasPredictionCol):
    """Evaluator for the unweighted mean of per-class F1 scores, for use in a ``CrossValidator``."""

    def __init__(
        self,
        label: str = "label",
        prediction: str = "prediction",
        n_classes: int = N_CLASSES,
    ) -> None:
        super().__init__()
        self._set(labelCol=label, predictionCol=prediction)
        self.n_classes = n_classes

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions = dataset.select(
            F.col(self.getLabelCol()).alias("label"),
            F.col(self.getPredictionCol()).alias("pred_class"),
        )
        return f1_scores(predictions, n_classes=self.n_classes).first().macro_f1
