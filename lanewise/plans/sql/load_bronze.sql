SELECT *
FROM typed_landed
