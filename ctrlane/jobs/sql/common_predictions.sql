-- OOF predictions of the two models paired on common IDs.
SELECT t.ID, t.clicked, t.p AS p_trees, s.p AS p_sequence
FROM model_predictions t JOIN model_predictions s ON t.ID = s.ID
WHERE t.split = 'oof' AND s.split = 'oof' AND t.model = 'trees' AND s.model = 'sequence'
