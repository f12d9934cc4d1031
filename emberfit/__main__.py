from emberfit.cli import main

main()
